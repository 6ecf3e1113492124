"""Tests for versioned tables: merge semantics, atomic commits and maintenance."""

import math
import re
from pathlib import Path

import pytest

from tests.building import (
    ts_at,
    create_df,
    make_hourly_rows,
    collect_values_by_time,
    collect_sorted_rows,
    write_parquet_file,
)
from wattloom.schemas import HISTORY, PREDICTIONS
from wattloom.sources import files, parquet, tables
from wattloom.sources.tables import (
    MAX_DIRS_PER_PARTITION,
    CommitMarker,
    VersionedTable,
    read_dataset,
)
from wattloom.sources.versions import VersionedOutput

CHANGES_SCHEMA = (
    "series_id STRING, ts TIMESTAMP, value DOUBLE, deleted BOOLEAN, source STRING"
)


@pytest.fixture
def history(spark, tmp_path) -> VersionedTable:
    return VersionedTable(spark, f"{tmp_path}/history", HISTORY)


@pytest.mark.parametrize("broadcast_limit", [0, parquet.MAX_BROADCAST_ROWS])
def test_insert_new_keeps_existing_rows_and_is_idempotent(
    spark, history, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(parquet, "MAX_BROADCAST_ROWS", broadcast_limit)
    history.insert_new(create_df(spark, make_hourly_rows([1, None]), HISTORY))
    incoming_df = create_df(spark, make_hourly_rows([7, 8, 9]), HISTORY)
    first_result = history.insert_new(incoming_df)
    replay_result = history.insert_new(incoming_df)
    assert (
        first_result.offered,
        first_result.added.count,
        replay_result.added.count,
    ) == (3, 1, 0)
    assert collect_values_by_time(history.read(), "value") == [1, None, 9]
    assert history.version == 2


def test_upsert_updates_only_specified_columns(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/predictions", PREDICTIONS)
    table.append(
        create_df(
            spark,
            [("a", ts_at(hour), 90, 1, 2, "old", "H+48", ts_at(-9)) for hour in (0, 1)],
            PREDICTIONS,
        )
    )
    incoming_df = create_df(
        spark,
        [("a", ts_at(hour), None, 3, 4, "new", "H+24", ts_at(-5)) for hour in (1, 2)],
        PREDICTIONS,
    )
    upsert_result = table.upsert(incoming_df, ["predicted_value", "prediction_date"])
    assert (upsert_result.figures["inserted"], upsert_result.figures["updated"]) == (
        1,
        1,
    )
    assert collect_sorted_rows(table.read()) == [
        ("a", ts_at(0), 90, 1, 2, "old", "H+48", ts_at(-9)),
        ("a", ts_at(1), None, 1, 2, "old", "H+48", ts_at(-5)),
        ("a", ts_at(2), None, 3, 4, "new", "H+24", ts_at(-5)),
    ]


def test_interrupted_write_leaves_table_unchanged(spark, history, stop_at_publish):
    history.append(create_df(spark, make_hourly_rows([1]), HISTORY))
    with stop_at_publish("history"):
        history.replace(create_df(spark, make_hourly_rows([2, 3]), HISTORY))
    assert collect_values_by_time(history.read(), "value") == [1]
    assert len(history.superseded_folders()) == 1


def test_conflicting_commit_is_rejected(spark, tmp_path):
    versions = VersionedOutput(spark, str(tmp_path))
    versions.publish({"writer": 1}, follows=0)
    with pytest.raises(FileExistsError):
        versions.publish({"writer": 2}, follows=0)
    assert versions.latest() == {"writer": 1}


def test_latest_version_number_tracks_each_commit(spark, tmp_path):
    versions = VersionedOutput(spark, str(tmp_path))
    for version in range(10):
        assert versions.latest_number() == version
        versions.publish({})


@pytest.mark.parametrize("base_rows", [3, 20_000], ids=["one month", "many months"])
def test_merge_preserves_updates_and_deletes(spark, history, base_rows):
    history.append(
        create_df(spark, make_hourly_rows(map(math.sqrt, range(base_rows))), HISTORY)
    )
    history.patch(
        create_df(
            spark,
            [("a", ts_at(0), None, True), ("a", ts_at(1), None, True)],
            CHANGES_SCHEMA,
        )
    )
    history.append(create_df(spark, [("a", ts_at(1), 10)], HISTORY))
    for value in (20, 30):
        history.patch(create_df(spark, [("a", ts_at(2), value, False)], CHANGES_SCHEMA))
    assert collect_values_by_time(history.read(), "value") == [
        10,
        30,
        *map(math.sqrt, range(3, base_rows)),
    ]
    assert history.read(version=1).count() == base_rows


@pytest.mark.parametrize("broadcast_limit", [0, parquet.MAX_BROADCAST_ROWS])
def test_write_reads_and_rewrites_only_affected_partitions(
    spark, history, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(parquet, "MAX_BROADCAST_ROWS", broadcast_limit)
    last_hour = 2 * 366 * 24
    history.append(
        create_df(
            spark, [("a", ts_at(hour), 1) for hour in range(0, last_hour, 100)], HISTORY
        )
    )
    files_before = set(history.read().inputFiles())
    for path in Path(history.path).glob("data-*/*/*.parquet"):
        if not re.search("=(2024|2026)-01-01", str(path)):
            # Deliberately corrupt the other month partitions so that reading any of them fails the test.
            path.write_bytes(b"not Parquet")

    assert (
        history.insert_new(
            create_df(spark, [("a", ts_at(1), 2), ("a", ts_at(last_hour), 2)], HISTORY)
        ).added.count
        == 2
    )
    upsert_result = history.upsert(
        create_df(spark, [("a", ts_at(0), 3), ("a", ts_at(last_hour + 1), 3)], HISTORY),
        ["value"],
    )
    assert (upsert_result.figures["inserted"], upsert_result.figures["updated"]) == (
        1,
        1,
    )
    assert [
        "=2024-01-01" in path
        for path in files_before - set(history.read().inputFiles())
    ] == [True]
    assert collect_values_by_time(history.read(months=["2024-01-01"]), "value")[:3] == [
        3,
        2,
        1,
    ]


def test_repeated_appends_keep_directory_count_bounded(spark, history):
    for hour in range(2 * MAX_DIRS_PER_PARTITION + 2):
        history.append(create_df(spark, [("a", ts_at(hour), hour)], HISTORY))
        assert len(history.read().inputFiles()) <= MAX_DIRS_PER_PARTITION
    assert collect_values_by_time(history.read(), "value") == list(range(hour + 1))
    assert collect_values_by_time(
        history.changed_rows(since=3, until=history.version), "value"
    ) == list(range(3, hour + 1))


def test_deleting_entire_month_from_base_preserves_other_months(
    spark, tmp_path, history
):
    history.start_from(
        write_parquet_file(
            tmp_path,
            [("a", ts_at(-1), 1), ("a", ts_at(0), 2), ("a", ts_at(744), 3)],
            HISTORY,
        )
    )
    history.patch(create_df(spark, [("a", ts_at(0), None, True)], CHANGES_SCHEMA))
    assert collect_values_by_time(history.read(), "value") == [1, 3]
    assert collect_values_by_time(history.changed_rows(since=1, until=2), "value") == [
        2
    ]


def test_compaction_preserves_rows_and_commit_markers_and_writes_plain_parquet(
    spark, history
):
    history.append(
        create_df(spark, make_hourly_rows([1, 2]), HISTORY), CommitMarker("feed", 4)
    )
    history.patch(create_df(spark, make_hourly_rows([5]), HISTORY))
    compacted = VersionedTable.open(spark, history.path).compact()
    assert (
        collect_values_by_time(compacted.rows, "value")
        == collect_values_by_time(history.read(), "value")
        == [5, 2]
    )
    assert history.has_applied(CommitMarker("feed", 4))
    assert not history.has_applied(CommitMarker("feed", 5)) and not history.has_applied(
        CommitMarker("other", 0)
    )


def test_writing_to_clone_does_not_modify_source(spark, tmp_path, history):
    source_path = Path(
        write_parquet_file(tmp_path, make_hourly_rows([math.nan, 2]), HISTORY)
    )
    original_bytes = source_path.read_bytes()
    history.start_from(str(source_path)).patch(
        create_df(spark, [("a", ts_at(1), 3)], HISTORY)
    )
    second_clone = VersionedTable(spark, f"{tmp_path}/second", HISTORY).start_from(
        history.path
    )
    assert collect_values_by_time(second_clone.read(), "value") == [None, 3]
    assert source_path.read_bytes() == original_bytes


def test_plain_parquet_is_readable_but_not_treated_as_empty_table(spark, tmp_path):
    write_parquet_file(tmp_path, make_hourly_rows([1]), HISTORY)
    assert read_dataset(spark, str(tmp_path), HISTORY).count() == 1
    with pytest.raises(ValueError, match="plain Parquet"):
        VersionedTable(spark, str(tmp_path), HISTORY).insert_new(
            create_df(spark, make_hourly_rows([2]), HISTORY)
        )


def test_staging_uses_scratch_root_and_cleans_up_only_its_own_files(spark):
    unrelated_file = f"{files.new_scratch_path(spark, 'test')}/note.txt"
    files.create_text_file(spark, unrelated_file, "stays")
    with parquet.staged(
        create_df(spark, make_hourly_rows([1]), HISTORY)
    ) as write_result:
        staged_file = write_result.rows.inputFiles()[0]
        assert files.qualify_path(spark, staged_file).startswith(
            files.qualify_path(spark, files.get_scratch_root(spark))
        )
    assert files.exists(spark, unrelated_file) and not files.exists(spark, staged_file)


def test_large_patch_shuffles_only_rows_near_changed_keys(spark, history, monkeypatch):
    history.append(
        create_df(
            spark,
            make_hourly_rows(range(10)) + make_hourly_rows(range(10), "b"),
            HISTORY,
        )
    )
    shuffled_row_counts = []
    monkeypatch.setattr(parquet, "MAX_BROADCAST_ROWS", 1)
    monkeypatch.setattr(
        tables,
        "gathered_by_month",
        lambda df: shuffled_row_counts.append(df.count()) or df,
    )
    history.patch(
        create_df(
            spark,
            [("a", ts_at(3), 30, False), ("a", ts_at(5), None, True)],
            CHANGES_SCHEMA,
        )
    )
    assert shuffled_row_counts == [2]
    assert collect_values_by_time(history.read().where("series_id = 'a'"), "value") == [
        0,
        1,
        2,
        30,
        4,
        6,
        7,
        8,
        9,
    ]
    assert collect_values_by_time(
        history.read().where("series_id = 'b'"), "value"
    ) == list(range(10))
