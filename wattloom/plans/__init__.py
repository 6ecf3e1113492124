"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

The directory contains ``<name>.parquet`` for the schemas in :mod:`wattloom.schemas` and is never modified. Queries
that write operate on copies in a new workspace under ``spark.checkpoint.dir`` and return the data read back
from it. The ``*_sql`` modules provide equivalent DuckDB SQL, which the tests use as a reference.
"""
