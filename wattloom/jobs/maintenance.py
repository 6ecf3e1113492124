"""Table maintenance jobs."""

from pyspark.sql import DataFrame, SparkSession

from wattloom.schemas import FEATURES, HISTORY, PREDICTIONS
from wattloom.session import create_small_dataframe
from wattloom.sources.database import Database, read_external_table
from wattloom.sources.parquet import WriteResult
from wattloom.sources.tables import InsertResult, VersionedTable

TABLE_LAYOUTS = {"history": HISTORY, "predictions": PREDICTIONS, "features": FEATURES}


def _table(spark: SparkSession, table_path: str, kind: str) -> VersionedTable:
    if kind not in TABLE_LAYOUTS:
        raise ValueError(f"kind must be one of {', '.join(TABLE_LAYOUTS)}")
    return VersionedTable(spark, table_path, TABLE_LAYOUTS[kind])


def start_table(
    spark: SparkSession, source_path: str, table_path: str, kind: str
) -> None:
    """Initialize a history, predictions or features table from existing Parquet files, without copying them."""
    _table(spark, table_path, kind).start_from(source_path)


def import_table(
    spark: SparkSession,
    database: Database,
    jdbc_table: str,
    table_path: str,
    kind: str,
    time_column: str = "ts",
    series_id: str | None = None,
) -> InsertResult:
    """Import a database table into a history or predictions table, skipping rows that already exist."""
    table = _table(spark, table_path, kind)
    return table.insert_new(
        read_external_table(database, jdbc_table, table.layout, time_column, series_id)
    )


def read_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Read any table or report that a job has written."""
    return VersionedTable.open(spark, table_path).read()


def compact_table(spark: SparkSession, table_path: str) -> WriteResult:
    """Rewrite a table as one plain Parquet folder, clustered by time."""
    return VersionedTable.open(spark, table_path).compact()


def superseded_folders(spark: SparkSession, table_path: str) -> DataFrame:
    """List the data folders that the table's current version no longer references. Nothing is deleted."""
    folders = VersionedTable.open(spark, table_path).superseded_folders()
    return create_small_dataframe(
        spark, [{"folder": folder} for folder in folders], "folder STRING"
    )
