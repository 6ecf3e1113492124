"""JDBC support for reading external hourly tables and storing the history table in a relational database."""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from typing import Self
from urllib.parse import urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from wattloom.operators.merging import new_rows
from wattloom.schemas import HISTORY, TableSpec
from wattloom.session import is_local
from wattloom.sources import files
from wattloom.sources.parquet import WriteResult, nan_to_null, staged

log = logging.getLogger(__name__)

_JDBC_BATCH_SIZE = 5_000
MAX_WRITE_ATTEMPTS = 3

# Suppress the log file in the working directory, and tune page and cache sizes for bulk loads.
_DERBY_SETTINGS = {
    "derby.stream.error.method": "java.io.Writer.nullWriter",
    "derby.storage.pageSize": "32768",
    "derby.storage.pageCacheSize": "2000",
    "derby.storage.logBufferSize": "1048576",
}

_HISTORY_COLUMNS = """
    series_id VARCHAR(4000) NOT NULL,
    id_length INTEGER NOT NULL,
    ts_micros BIGINT NOT NULL,
    load_mw DOUBLE PRECISION,
    source VARCHAR(4000),
    PRIMARY KEY (ts_micros, series_id, id_length)
"""


@dataclass(frozen=True)
class Database:
    """A JDBC URL, its connection ``properties`` (such as user and password) and the number of parallel connections."""

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def in_process(cls, spark: SparkSession, folder: str) -> Self:
        """Return an embedded Derby database in a local directory, for experimenting in local mode without a server."""
        uri = urlsplit(files.qualify_path(spark, folder))
        if not is_local(spark) or uri.scheme != "file":
            raise RuntimeError(
                "executors cannot see an in-process database; give the JDBC address of a server"
            )
        for name, value in _DERBY_SETTINGS.items():
            spark._jvm.java.lang.System.setProperty(name, value)
        # More than two writers only add lock contention in Derby.
        return cls(spark, f"jdbc:derby:{uri.path};create=true", connections=2)

    def query(self, source: str, predicates: list[str] | None = None) -> DataFrame:
        """Read a table or aliased subquery, using one connection per SQL predicate."""
        options = {
            "fetchsize": str(_JDBC_BATCH_SIZE),
            "preferTimestampNTZ": "true",
            **self.properties,
        }
        return self.spark.read.jdbc(
            self.url, source, predicates=predicates, properties=options
        )

    def scan(self, table: str, partition_column: str) -> DataFrame:
        """Read a table in parallel, range-partitioned on a non-null numeric or timestamp column."""
        # Query MIN and MAX separately so the database can get both from an index.
        bounds_sql = " UNION ALL ".join(
            f"SELECT {agg}({partition_column}) AS bound FROM {table}"
            for agg in ("MIN", "MAX")
        )
        bounds_df = self.query(f"({bounds_sql}) AS ends")
        low, high = bounds_df.selectExpr("min(bound)", "max(bound)").first()
        return self.query(table, self._ranges(partition_column, low, high))

    def _ranges(
        self, column: str, low: int | datetime | None, high: int | datetime | None
    ) -> list[str]:
        """Build partition predicates covering all rows. Spark cannot generate these for TIMESTAMP_NTZ columns."""
        indices = [] if low == high else range(1, self.connections)
        bounds = [low + (high - low) * i // self.connections for i in indices]
        literals = [
            (
                f"{{ts '{bound:%Y-%m-%d %H:%M:%S}'}}"
                if isinstance(bound, datetime)
                else bound
            )
            for bound in bounds
        ]
        lower_predicates = ["1 = 1", *[f"{column} >= {bound}" for bound in literals]]
        upper_predicates = [*[f"{column} < {bound}" for bound in literals], "1 = 1"]
        return [
            f"{lower} AND {upper}"
            for lower, upper in zip(lower_predicates, upper_predicates)
        ]

    def append(self, df: DataFrame, table: str, *key: str) -> None:
        """Bulk insert in key order, so each connection writes to a separate range of the index."""
        sorted_df = df.repartitionByRange(self.connections, *key).sortWithinPartitions(
            *key
        )
        sorted_df.write.jdbc(
            self.url,
            table,
            "append",
            {**self.properties, "batchsize": str(_JDBC_BATCH_SIZE)},
        )

    def create_if_absent(self, table: str, columns_ddl: str) -> None:
        with self._connection() as connection:
            catalog = connection.getMetaData()
            schema, _, name = (
                table.upper() if catalog.storesUpperCaseIdentifiers() else table.lower()
            ).rpartition(".")
            if not catalog.getTables(
                None, schema or connection.getSchema(), name, None
            ).next():
                connection.createStatement().execute(
                    f"CREATE TABLE {table} ({columns_ddl})"
                )

    def execute(self, *statements: str) -> None:
        """Run SQL statements in a single transaction."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            finally:
                connection.rollback()

    @contextmanager
    def _connection(self) -> Iterator:
        """Open a raw connection for operations Spark's JDBC source lacks, such as declaring keys or merging rows."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.update(self.properties)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield connection
        finally:
            connection.close()


def read_external_table(
    database: Database,
    table: str,
    spec: TableSpec,
    time_column: str = "ts",
    series_id: str | None = None,
) -> DataFrame:
    """Read an externally managed table and conform it to the schema of ``spec``.

    Columns are matched by name, and missing columns are filled with nulls. Pass ``series_id`` for a table that
    holds a single series. Timestamps without a time zone are interpreted as UTC.
    """
    df = database.scan(table, time_column).withColumnRenamed(time_column, "ts")
    df = df if series_id is None else df.withColumn("series_id", lit(series_id))
    dtypes = {name.lower(): dtype for name, dtype in df.dtypes}
    if not dtypes.keys() >= set(spec.key):
        raise ValueError(f"{table} lacks one of the key columns {spec.key}")
    exprs = {
        name: f"string({name}) || 'Z'" if dtype == "timestamp_ntz" else name
        for name, dtype in dtypes.items()
    }
    columns = [
        expr(exprs.get(column.name, "NULL")).cast(column.dataType)
        for column in spec.schema
    ]
    return nan_to_null(df.select(*columns).toDF(*spec.columns), spec.schema)


class DatabaseHistory:
    """A database-backed history table, created if it does not exist.

    Two columns are encoded on write so that database settings cannot affect results.
    Timestamps are stored as epoch microseconds to avoid time zone conversion. The primary key includes the
    length of the series ID, because standard SQL ignores trailing spaces when comparing strings.
    """

    def __init__(self, database: Database, table: str = HISTORY.name):
        self.database = database
        self.table = table
        database.create_if_absent(table, _HISTORY_COLUMNS)

    def read(self) -> DataFrame:
        return self._read_where("true")

    def insert_new(self, df: DataFrame) -> int:
        """Insert rows whose keys are not yet in the table and return their count. Keys in ``df`` must be unique."""
        with staged(nan_to_null(df, HISTORY.schema)) as incoming:
            return (
                self._insert_missing(incoming, MAX_WRITE_ATTEMPTS)
                if incoming.count
                else 0
            )

    def _read_where(self, predicate: str) -> DataFrame:
        df = self.database.scan(self.table, "ts_micros").where(predicate)
        return df.selectExpr(
            "series_id", "timestamp_micros(ts_micros)", "load_mw", "source"
        ).toDF(*HISTORY.columns)

    def _insert_missing(self, incoming: WriteResult, attempts_left: int) -> int:
        """Insert missing rows, retrying on failure.

        A task that is rerun after committing violates the primary key; the next attempt inserts the remaining rows.
        """
        existing_df = self._read_where(
            "ts_micros BETWEEN {first_micros} AND {last_micros}".format(
                **incoming.figures
            )
        )
        with staged(
            new_rows(existing_df, incoming.rows), unsourced="count_if(source IS NULL)"
        ) as inserts:
            try:
                self._append(inserts)
            except (Py4JJavaError, PySparkException):
                if attempts_left == 1:
                    raise
                log.warning(
                    "%s: the insert failed and is tried again",
                    self.table,
                    exc_info=True,
                )
                self._insert_missing(inserts, attempts_left - 1)
        return inserts.count

    def _append(self, inserts: WriteResult) -> None:
        df = inserts.rows.selectExpr(
            "series_id",
            "length(series_id) AS id_length",
            "unix_micros(ts) AS ts_micros",
            "value AS load_mw",
            "source",
        )
        self.database.append(
            df.where("source IS NOT NULL"), self.table, "ts_micros", "series_id"
        )
        if inserts.figures["unsourced"]:
            # Spark binds null strings with a JDBC type that some databases reject, so omit the column for these rows.
            self.database.append(
                df.where("source IS NULL").drop("source"),
                self.table,
                "ts_micros",
                "series_id",
            )
