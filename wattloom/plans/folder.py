"""Access to a query's input datasets and its scratch workspace for outputs."""

from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wattloom.operators.periods import Periods
from wattloom.schemas import PERIODS, TableSpec
from wattloom.session import apply_runtime_settings
from wattloom.sources.database import Database
from wattloom.sources.files import new_scratch_path
from wattloom.sources.tables import VersionedTable, read_dataset

# A data folder is a snapshot, so queries default "now" to the snapshot timestamp.
AS_OF = datetime(2026, 4, 19, 12, tzinfo=UTC)
DATABASE_URL_SETTING = "spark.wattloom.database.url"


class DataFolder:
    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = apply_runtime_settings(spark)
        self.data_dir = data_dir

    @cached_property
    def _workspace(self) -> str:
        return new_scratch_path(self.spark, "query")

    def path(self, spec: TableSpec) -> str:
        return f"{self.data_dir}/{spec.name}.parquet"

    def read(self, spec: TableSpec) -> DataFrame:
        return read_dataset(self.spark, self.path(spec), spec)

    def periods(self) -> Periods:
        return Periods(self.read(PERIODS))

    def output(self, name: str) -> str:
        """Return the output path for ``name`` in the workspace."""
        return f"{self._workspace}/{name}"

    @property
    def reports(self) -> str:
        return self.output("reports")

    def copy(self, spec: TableSpec) -> VersionedTable:
        """Create a versioned table in the workspace, initialized from the input dataset."""
        return VersionedTable(self.spark, self.output(spec.name), spec).start_from(
            self.path(spec)
        )

    def database(self, url: str | None = None, **credentials: str) -> Database:
        """Return the database at ``url``, falling back to the session config, then to a new in-process database."""
        url = url or self.spark.conf.get(DATABASE_URL_SETTING, None)
        if url:
            return Database(self.spark, url, credentials)
        return Database.in_process(self.spark, self.output("database"))
