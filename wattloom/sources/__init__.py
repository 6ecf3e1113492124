"""Sources and sinks: Parquet tables, API responses, hourly CSV files and relational databases."""
