"""Merge strategies for keyed tables. Each returns only the rows that need to be written."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, min_by, struct

from wattloom.defaults import SOURCE_TAG
from wattloom.schemas import HOUR_KEY

# A stored value within this many MW of its finalized hourly mean needs no repair.
REPAIR_TOLERANCE = 0.001


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name. All must have the same columns."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def tag_source(hours: DataFrame, source: str = SOURCE_TAG) -> DataFrame:
    """Convert hourly values to history rows by adding the ``source`` column."""
    return hours.withColumn("source", lit(source))


def deduplicate_by_key(
    rows: DataFrame, order: Sequence[str], key: Sequence[str] = HOUR_KEY
) -> DataFrame:
    """Keep the first row per key, ranked by the ``order`` columns."""
    payload = struct(*[name for name in rows.columns if name not in key])
    return (
        rows.groupBy(*key)
        .agg(min_by(payload, struct(*order)).alias("first"))
        .select(*key, "first.*")
    )


def new_rows(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str] = HOUR_KEY
) -> DataFrame:
    """Return incoming rows whose key is not in ``stored``. A stored row takes precedence even if its value is null."""
    return incoming.join(stored, list(key), "left_anti")


def resolve_upserts(
    stored: DataFrame,
    incoming: DataFrame,
    update_columns: Sequence[str],
    key: Sequence[str] = HOUR_KEY,
    only_if: str = "true",
) -> DataFrame:
    """Return the upserted row for each incoming key, with an ``inserted`` flag.

    New keys are inserted unchanged. On a match, only ``update_columns`` are overwritten, even with null.
    Matches that fail ``only_if``, a SQL predicate over ``stored.*`` and ``incoming.*``, are omitted.
    """
    value_exprs = [
        (
            f"incoming.{name}"
            if name in update_columns
            else f"if(matched, stored.{name}, incoming.{name}) AS {name}"
        )
        for name in stored.columns
        if name not in key
    ]
    return (
        incoming.alias("incoming")
        .join(
            stored.withColumn("matched", lit(True)).alias("stored"), list(key), "left"
        )
        .where(f"matched IS NULL OR ({only_if})")
        .selectExpr(*key, *value_exprs, "matched IS NULL AS inserted")
    )


def find_history_repairs(history: DataFrame, finalized_means: DataFrame) -> DataFrame:
    """Return the old and new values of stored hours that are null or differ from their finalized mean."""
    return (
        history.selectExpr(*HOUR_KEY, "source", "value AS old_value")
        .join(
            finalized_means.selectExpr(*HOUR_KEY, "value AS new_value").hint("merge"),
            list(HOUR_KEY),
        )
        .where(f"old_value IS NULL OR abs(new_value - old_value) > {REPAIR_TOLERANCE}D")
    )
