"""Keyed tables on plain Parquet, which by itself can neither merge rows nor commit several files at once.

Changes are written with Spark's own partitions by UTC month, and a version lists the folders that are current for
each month. New keys only add folders. Changed or deleted keys rewrite the months that hold them. So reading is a
plain scan, and a write reads only the months that it touches. A table without ``ts`` in its key is a single part.

A table may start from a ``base``: a dataset that was written whole or is only referred to. Its rows count for all
months that have not been ``rewritten`` since. There is one writer at a time; a second one fails.
"""

from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit
from pyspark.sql.types import StructType

from wattloom.functions.months import MONTH_COLUMN, build_month_predicate
from wattloom.operators import merging
from wattloom.schemas import TableSpec
from wattloom.sources import files
from wattloom.sources.parquet import (
    WriteResult,
    gathered_by_month,
    collect_months_sql,
    read_parquet,
    staged,
    write_by_month,
    write_parquet,
)
from wattloom.sources.versions import VersionedOutput

# When appends leave a partition with more directories than this, the small ones are compacted into one.
MAX_DIRS_PER_PARTITION = 8
_ALL_PARTITIONS = "all"
_IN_CHANGED_RANGE = "ts BETWEEN changed_from AND changed_until"


class CommitMarker(NamedTuple):
    """The last position processed from a source, such as a stream's batch ID or another table's version.

    It is committed atomically with the data, so a replay can detect steps that have already been applied.
    """

    source: str
    position: int


class InsertResult(NamedTuple):
    offered: int
    added: WriteResult


@dataclass(frozen=True)
class _Snapshot:
    number: int = 0
    base: str | None = None
    rewritten: list[str] = field(default_factory=list)
    parts: dict[str, list[str]] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)

    @property
    def is_empty(self) -> bool:
        return not (self.base or self.parts)

    @property
    def folders(self) -> set[str]:
        return {
            folder
            for partition_dirs in self.parts.values()
            for folder in partition_dirs
        }

    def with_folders(self, new_dirs: Mapping[str, str]) -> Self:
        extended = {
            partition: [*self.parts.get(partition, []), folder]
            for partition, folder in new_dirs.items()
        }
        return replace(self, parts=self.parts | extended)

    def without(self, parts: Collection[str]) -> Self:
        if _ALL_PARTITIONS in parts:
            return _Snapshot(self.number, marks=self.marks)
        remaining = {
            partition: dirs
            for partition, dirs in self.parts.items()
            if partition not in parts
        }
        return replace(
            self,
            parts=remaining,
            rewritten=sorted({*self.rewritten, *parts}) if self.base else [],
        )


class VersionedTable:
    """A versioned table stored at ``path``. Reads return no rows until the first write."""

    def __init__(self, spark: SparkSession, path: str, layout: TableSpec):
        self.spark = spark
        self.path = path
        self.layout = layout
        self._versions = VersionedOutput(spark, path)
        self._by_month = "ts" in layout.key

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open an existing table using the schema and key in its latest manifest."""
        manifest = VersionedOutput(spark, path).latest()
        schema = StructType.fromDDL(manifest["schema"])
        return cls(
            spark, path, TableSpec(manifest["name"], schema, tuple(manifest["key"]))
        )

    @property
    def version(self) -> int:
        return self._versions.latest_number()

    def position(self, source: str) -> int | None:
        """Return the last committed position for ``source``."""
        return self._load().marks.get(source)

    def has_applied(self, marker: CommitMarker) -> bool:
        position = self.position(marker.source)
        return position is not None and position >= marker.position

    def read(
        self, version: int | None = None, months: Collection[str] | None = None
    ) -> DataFrame:
        """Read the current or an earlier snapshot, optionally limited to ``months``. Later writes do not affect it."""
        return self._rows(self._load(version), months)

    def changed_rows(self, since: int, until: int) -> DataFrame | None:
        """Return the symmetric difference of two versions, scanning only the directories they do not share.

        Return None if the table was missing or empty at ``since``, or has been fully overwritten.
        """
        old_snapshot = self._load(since)
        new_snapshot = self._load(until)
        if old_snapshot.is_empty or old_snapshot.base != new_snapshot.base:
            return None
        candidates_df = self._scan(sorted(old_snapshot.folders ^ new_snapshot.folders))
        if months := {*old_snapshot.rewritten} ^ {*new_snapshot.rewritten}:
            candidates_df = candidates_df.union(
                self._scan([new_snapshot.base]).where(build_month_predicate(months))
            )
        return (
            candidates_df.groupBy(self.layout.columns)
            .count()
            .where("count = 1")
            .drop("count")
        )

    def superseded_folders(self) -> list[str]:
        """List data directories that only earlier versions reference or that an interrupted job orphaned."""
        snapshot = self._load()
        referenced_dirs = {
            snapshot.base,
            *[folder for dirs in snapshot.parts.values() for folder in dirs],
        }
        active_roots = {
            folder.partition("/")[0] for folder in referenced_dirs if folder
        }
        unused_dirs = []
        for folder in self._versions.folders():
            unused_dirs += (
                sorted(set(self._month_folders(folder).values()) - referenced_dirs)
                if folder in active_roots
                else [folder]
            )
        return list(map(self._versions.resolve, unused_dirs))

    def start_from(self, path: str) -> Self:
        """Initialize the table as a shallow clone of another table or Parquet dataset, unless it already exists.

        The source files are referenced, not copied. They are never modified and must stay in place.
        """
        if not self.version:
            source = VersionedTable(
                self.spark, files.qualify_path(self.spark, path), self.layout
            )
            snapshot = source._load(source.version)
            resolve = source._versions.resolve
            base = (
                snapshot.base and resolve(snapshot.base)
                if snapshot.number
                else source.path
            )
            partitions = {
                partition: list(map(resolve, dirs))
                for partition, dirs in snapshot.parts.items()
            }
            self._publish(_Snapshot(0, base, snapshot.rewritten, partitions))
        return self

    def replace(
        self, rows: DataFrame, marker: CommitMarker | None = None, **figures: str
    ) -> WriteResult:
        """Make ``rows`` the whole table, as one plain Parquet folder."""
        snapshot = self._load()
        folder = self._versions.new_folder()
        result = write_parquet(rows, self._versions.resolve(folder), **figures)
        self._publish(
            _Snapshot(
                snapshot.number, folder if result.count else None, marks=snapshot.marks
            ),
            marker,
        )
        return result

    def append(
        self,
        rows: DataFrame,
        marker: CommitMarker | None = None,
        in_place: bool = False,
        **figures: str,
    ) -> WriteResult:
        """Append rows whose keys are known to be new. Use ``in_place`` to skip a shuffle if each task has few months."""
        return self._append(self._load(), rows, marker, figures, in_place)

    def patch(
        self, rows: DataFrame, marker: CommitMarker | None = None, **figures: str
    ) -> WriteResult:
        """Insert or replace rows by key. Rows whose ``deleted`` column is true delete their key."""
        return self._change(self._load(), rows, marker, figures, may_be_stored="true")

    def insert_new(self, rows: DataFrame, in_place: bool = False) -> InsertResult:
        """Idempotently insert the rows whose keys are not yet in the table. ``rows`` must have unique keys.

        Set ``in_place`` if each task holds only a few months. The rows are then not shuffled, unless the existing
        keys they must be compared with are too many to broadcast.
        """
        snapshot, key = self._load(), self.layout.key
        if snapshot.is_empty:
            result = self._append(snapshot, rows, None, {}, in_place)
            return InsertResult(result.count, result)
        with staged(rows, months=self._parts_where("true")) as incoming, self._matching(
            snapshot, incoming
        ) as existing_df:
            if in_place and not incoming.is_small:
                with staged(existing_df.select(*key)) as existing_keys:
                    new_df = merging.new_rows(
                        existing_keys.for_join, incoming.rows, key
                    )
                    return InsertResult(
                        incoming.count,
                        self._append(
                            snapshot, new_df, None, {}, existing_keys.is_small
                        ),
                    )
            new_df = merging.new_rows(existing_df, incoming.rows, key)
            return InsertResult(
                incoming.count, self._append(snapshot, new_df, None, {}, in_place)
            )

    def upsert(
        self, rows: DataFrame, update_columns: Sequence[str], only_if: str = "true"
    ) -> WriteResult:
        """Upsert rows with unique keys, following :func:`wattloom.operators.merging.resolve_upserts`.

        The result includes the ``inserted`` and ``updated`` metrics.
        """
        snapshot = self._load()
        metrics = {
            "inserted": "count_if(inserted)",
            "updated": "count_if(NOT inserted)",
        }
        if snapshot.is_empty:
            return self._append(
                snapshot, rows.withColumn("inserted", lit(True)), None, metrics
            )
        with staged(rows, months=self._parts_where("true")) as incoming, self._matching(
            snapshot, incoming
        ) as existing_df:
            merged_df = merging.resolve_upserts(
                existing_df, incoming.rows, update_columns, self.layout.key, only_if
            )
            return self._change(
                snapshot, merged_df, None, metrics, may_be_stored="NOT inserted"
            )

    def compact(self) -> WriteResult:
        """Rewrite the table as one plain Parquet folder, clustered by time so that scans can skip files."""
        df = self.read()
        if "ts" in self.layout.columns:
            sort_columns = dict.fromkeys(["ts", *self.layout.key])
            df = df.repartitionByRange(*sort_columns).sortWithinPartitions(
                *sort_columns
            )
        return self.replace(df)

    def _load(self, number: int | None = None) -> _Snapshot:
        if number is None:
            number = self.version
            if not number and files.names(self.spark, self.path, "{*.parquet,*=*}"):
                raise ValueError(
                    f"{self.path} is a plain Parquet dataset; start a table from it elsewhere"
                )
        return (
            _Snapshot(**self._versions.read(number)["state"]) if number else _Snapshot()
        )

    def _publish(self, version: _Snapshot, marker: CommitMarker | None = None) -> None:
        state = replace(
            version,
            number=version.number + 1,
            marks=version.marks | dict([marker] if marker else []),
        )
        metadata = {
            "name": self.layout.name,
            "schema": self.layout.schema.simpleString(),
            "key": self.layout.key,
        }
        self._versions.publish(
            metadata | {"state": asdict(state)}, follows=version.number
        )

    def _parts_where(self, condition: str) -> str:
        """Build a SQL aggregate that lists the partitions of the rows matching ``condition``."""
        return (
            collect_months_sql(condition)
            if self._by_month
            else f"if(bool_or({condition}), '{_ALL_PARTITIONS}', '')"
        )

    def _scan(self, dirs: Sequence[str]) -> DataFrame:
        return read_parquet(
            self.spark, list(map(self._versions.resolve, dirs)), self.layout.schema
        )

    def _rows(
        self, version: _Snapshot, parts: Collection[str] | None = None
    ) -> DataFrame:
        selected_dirs = [
            folder
            for partition, dirs in version.parts.items()
            if parts is None or partition in parts
            for folder in dirs
        ]
        scans = [self._scan(selected_dirs)] if selected_dirs else []
        if version.base and (parts is None or _ALL_PARTITIONS in parts):
            scans.append(
                self._scan([version.base]).where(
                    f"NOT {build_month_predicate(version.rewritten)}"
                )
            )
        elif version.base and (base_months := set(parts) - set(version.rewritten)):
            scans.append(
                self._scan([version.base]).where(build_month_predicate(base_months))
            )
        return merging.union_all(scans or [self._scan([])])

    @contextmanager
    def _with_spans(
        self, existing_df: DataFrame, changes: WriteResult
    ) -> Iterator[DataFrame | None]:
        """Yield existing rows with their series' changed time range, or None if the ranges are too many to broadcast."""
        series_key = [name for name in self.layout.key if name != "ts"]
        bounds = expr("min(ts) AS changed_from"), expr("max(ts) AS changed_until")
        with staged(changes.rows.groupBy(series_key).agg(*bounds)) as ranges:
            yield (
                existing_df.join(ranges.for_join, series_key or None, "left")
                if ranges.is_small
                else None
            )

    @contextmanager
    def _matching(
        self, version: _Snapshot, incoming: WriteResult
    ) -> Iterator[DataFrame]:
        """Yield the existing rows that may share a key with ``incoming``, with a join hint applied.

        Only the incoming months are read. A small input is broadcast to filter the table without a shuffle; the
        matches cannot outnumber it, so they are broadcast too. For a large input, the table is filtered to the
        incoming time range of each series, so that the remaining rows are not shuffled and sorted.
        """
        existing_df = self._rows(version, incoming.months).where(incoming.time_range)
        join_keys = list(self.layout.key)
        if incoming.is_small:
            yield broadcast(
                existing_df.join(
                    broadcast(incoming.rows.select(join_keys)), join_keys, "left_semi"
                )
            )
        elif not self._by_month:
            yield existing_df.hint("merge")
        else:
            with self._with_spans(existing_df, incoming) as with_ranges_df:
                yield (
                    existing_df
                    if with_ranges_df is None
                    else with_ranges_df.where(_IN_CHANGED_RANGE).select(
                        existing_df.columns
                    )
                ).hint("merge")

    def _month_folders(self, folder: str) -> dict[str, str]:
        names = files.names(
            self.spark, self._versions.resolve(folder), f"{MONTH_COLUMN}=*"
        )
        return {name.partition("=")[2]: f"{folder}/{name}" for name in names}

    def _write(
        self, rows: DataFrame, figures: Mapping[str, str], in_place: bool = False
    ) -> tuple[dict[str, str], WriteResult]:
        """Write rows without committing them. Return each non-empty partition's directory and the write result."""
        folder = self._versions.new_folder()
        if not self._by_month:
            result = write_parquet(rows, self._versions.resolve(folder), **figures)
            return {_ALL_PARTITIONS: folder} if result.count else {}, result
        partitioned_df = rows if in_place else gathered_by_month(rows)
        result = write_by_month(
            partitioned_df, self._versions.resolve(folder), **figures
        )
        return self._month_folders(folder), result

    def _append(
        self,
        snapshot: _Snapshot,
        rows: DataFrame,
        marker: CommitMarker | None,
        figures: Mapping[str, str],
        in_place: bool = False,
    ) -> WriteResult:
        new_dirs, result = self._write(rows, figures, in_place)
        if new_dirs or marker or not snapshot.number:
            self._publish(self._folded(snapshot.with_folders(new_dirs)), marker)
        return result

    def _change(
        self,
        snapshot: _Snapshot,
        rows: DataFrame,
        marker: CommitMarker | None,
        figures: Mapping[str, str],
        may_be_stored: str,
    ) -> WriteResult:
        """Rewrite the partitions where an incoming row matches ``may_be_stored``, and append to the others."""
        folder = self._versions.resolve(self._versions.new_folder())
        changes = write_parquet(
            rows, folder, months=self._parts_where(may_be_stored), **figures
        )
        if changes.count or marker or not snapshot.number:
            new_dirs = self._rewrite(self._rows(snapshot, changes.months), changes)
            self._publish(
                self._folded(snapshot.without(changes.months).with_folders(new_dirs)),
                marker,
            )
        return changes

    def _rewrite(self, existing_df: DataFrame, changes: WriteResult) -> dict[str, str]:
        """Write the existing rows with the changes applied, and return each partition's directory.

        If the changes are too large to broadcast, their per-series time ranges may still be small enough. Rows outside
        those ranges are then copied without a shuffle, and only the rest are shuffled.
        """
        key = list(self.layout.key)
        columns = self.layout.columns
        upserts_df = changes.rows.where(
            "deleted IS NOT TRUE" if "deleted" in changes.rows.columns else "true"
        )

        def apply_changes(rows: DataFrame) -> DataFrame:
            return upserts_df.select(columns).unionByName(
                rows.join(changes.for_join, key, "left_anti")
            )

        if self._by_month and changes.months and not changes.is_small:
            with self._with_spans(existing_df, changes) as with_ranges_df:
                if with_ranges_df is not None:
                    merged_df = gathered_by_month(
                        apply_changes(
                            with_ranges_df.where(_IN_CHANGED_RANGE).select(columns)
                        )
                    )
                    unchanged_df = with_ranges_df.where(
                        f"({_IN_CHANGED_RANGE}) IS NOT TRUE"
                    ).select(columns)
                    return self._write(
                        merged_df.union(unchanged_df), {}, in_place=True
                    )[0]
        return self._write(apply_changes(existing_df), {})[0]

    def _folded(self, version: _Snapshot) -> _Snapshot:
        """Compact the small directories of partitions that exceed ``MAX_DIRS_PER_PARTITION``.

        Older directories larger than all newer ones in their partition combined are kept, to limit write amplification.
        """
        partitions = dict(version.parts)
        dirs_to_compact = []
        for partition, dirs in version.parts.items():
            if len(dirs) > MAX_DIRS_PER_PARTITION:
                sizes = [
                    files.size_in_bytes(self.spark, self._versions.resolve(folder))
                    for folder in dirs
                ]
                split_index = next(
                    (
                        i
                        for i in range(len(sizes) - 2)
                        if sizes[i] <= sum(sizes[i + 1 :])
                    ),
                    -2,
                )
                partitions[partition], dirs_to_compact = (
                    dirs[:split_index],
                    dirs_to_compact + dirs[split_index:],
                )
        return (
            replace(version, parts=partitions).with_folders(
                self._write(self._scan(dirs_to_compact), {})[0]
            )
            if dirs_to_compact
            else version
        )


def read_dataset(spark: SparkSession, path: str, layout: TableSpec) -> DataFrame:
    """Read a :class:`VersionedTable` or a plain Parquet file or directory using the schema of ``layout``."""
    table = VersionedTable(spark, path, layout)
    version = table.version
    return (
        table.read(version) if version else read_parquet(spark, [path], layout.schema)
    )


def write_dataset(
    rows: DataFrame, path: str, key: tuple[str, ...] = (), **figures: str
) -> WriteResult:
    """Write a job's output as the :class:`VersionedTable` at ``path``, replacing the output of any earlier run."""
    spec = TableSpec(path.rstrip("/").rpartition("/")[2], rows.schema, key)
    return VersionedTable(rows.sparkSession, path, spec).replace(rows, **figures)
