"""Parquet I/O: read with an explicit schema, and collect reporting metrics on write."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import StructType

from wattloom.functions.clock import SECONDS_PER_DAY
from wattloom.functions.months import MONTH_COLUMN, month_column
from wattloom.schemas import DOUBLE
from wattloom.sources.files import scratch_folder

MAX_BROADCAST_ROWS = 200_000
# A task holds a whole row group on the heap while it writes or reads one. The default is 128 MB.
ROW_GROUP_BYTES = 16 * 2**20
_MONTH_OF_TS = (
    f"trunc(date_from_unix_date(floor(unix_seconds(ts) / {SECONDS_PER_DAY})), 'month')"
)


def nan_to_null(rows: DataFrame, schema: StructType) -> DataFrame:
    """Replace NaN with null in double columns at the source. Both mean "missing", but aggregates only skip nulls."""
    return rows.selectExpr(
        *[
            (
                f"nanvl({field.name}, NULL) AS {field.name}"
                if field.dataType == DOUBLE
                else field.name
            )
            for field in schema
        ]
    )


def _create_reader(spark: SparkSession, schema: StructType) -> DataFrameReader:
    """Create a reader with the given schema and vectored I/O disabled.

    Vectored reads copy whole column chunks through off-heap buffers, which their threads then retain.
    """
    return spark.read.schema(schema).option("parquet.hadoop.vectored.io.enabled", False)


def read_parquet(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read Parquet files or directories. Return an empty DataFrame if ``paths`` is empty."""
    if not paths:
        return spark.range(0).selectExpr(
            *[f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in schema]
        )
    return nan_to_null(_create_reader(spark, schema).parquet(*paths), schema)


@dataclass(frozen=True)
class WriteResult:
    """A DataFrame materialized on disk, with the metrics collected during the write."""

    rows: DataFrame
    figures: dict

    @property
    def count(self) -> int:
        return self.figures["count"]

    @property
    def time_range(self) -> str:
        """A SQL predicate on ``ts`` that covers all written rows, for pruning scans of other data."""
        min_micros = self.figures.get("first_micros")
        max_micros = self.figures.get("last_micros")
        if min_micros is None:
            return "true" if self.count else "false"
        return f"ts BETWEEN timestamp_micros({min_micros}) AND timestamp_micros({max_micros})"

    @property
    def is_small(self) -> bool:
        """Whether the row count is low enough to broadcast. High compression makes file size a poor indicator."""
        return self.count <= MAX_BROADCAST_ROWS

    @property
    def for_join(self) -> DataFrame:
        """The DataFrame with a join hint: broadcast if small, sort-merge otherwise."""
        return broadcast(self.rows) if self.is_small else self.rows.hint("merge")

    @property
    def months(self) -> set[str]:
        """The months listed in the ``months`` metric, as computed by :func:`collect_months_sql`."""
        return set(self.figures["months"].split())


def collect_months_sql(predicate: str = "true", month: str = _MONTH_OF_TS) -> str:
    """Build a SQL aggregate that lists the distinct months of matching rows as a space-separated string."""
    return f"array_join(CAST(collect_set(if({predicate}, {month}, NULL)) AS ARRAY<STRING>), ' ')"


def _observe_metrics(
    rows: DataFrame, figures: dict[str, str]
) -> tuple[DataFrame, Observation]:
    figures = figures | {"count": "count(*)"}
    if "ts" in rows.columns:
        figures.update(
            first_micros="min(unix_micros(ts))", last_micros="max(unix_micros(ts))"
        )
    observation = Observation()
    return (
        rows.observe(
            observation, *[expr(f"{sql} AS {name}") for name, sql in figures.items()]
        ),
        observation,
    )


def write_parquet(rows: DataFrame, folder: str, **figures: str) -> WriteResult:
    """Write to a directory that must not exist. ``figures`` are SQL aggregate metrics computed in the same pass."""
    observed_df, observation = _observe_metrics(rows, figures)
    observed_df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(folder)
    return WriteResult(
        _create_reader(rows.sparkSession, rows.schema).parquet(folder), observation.get
    )


def gathered_by_month(rows: DataFrame) -> DataFrame:
    """Rebalance partitions by UTC month to avoid small files. Spark splits oversized partitions."""
    return (
        rows.select("*", month_column())
        .hint("rebalance", MONTH_COLUMN)
        .drop(MONTH_COLUMN)
    )


def write_by_month(rows: DataFrame, folder: str, **figures: str) -> WriteResult:
    """Like :func:`write_parquet`, but partitioned by UTC month. Each task writes one file per month it holds."""
    observed_df, observation = _observe_metrics(
        rows.select("*", month_column()), figures
    )
    observed_df.write.partitionBy(MONTH_COLUMN).parquet(folder)
    reader = _create_reader(rows.sparkSession, rows.schema).option(
        "recursiveFileLookup", True
    )
    return WriteResult(reader.parquet(folder), observation.get)


@contextmanager
def staged(rows: DataFrame, **figures: str) -> Iterator[WriteResult]:
    """Materialize ``rows`` for reuse in a shared scratch directory, where they survive executor loss."""
    with scratch_folder(rows.sparkSession) as folder:
        yield write_parquet(rows, folder, **figures)
