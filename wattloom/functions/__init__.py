"""Column expressions for timestamp arithmetic, the holiday calendar, error metrics and display labels."""
