"""Ordered operations on a time series without moving the whole series into one partition.

Time is split into fixed-length blocks, and windows are partitioned by series *and* block. A block gets the data
it needs from other blocks either as overlap rows or as a one-row summary per block. The results are identical
to those of a window over the whole series, regardless of the series' length.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    flatten,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
)

from wattloom.defaults import HOURS_PER_WEEK
from wattloom.functions.clock import SECONDS_PER_HOUR, add_hours, epoch_hour
from wattloom.schemas import SERIES_KEY

# Use whole weeks so that no UTC day spans two blocks. Two weeks of overlap rows add 8% to a block.
BLOCK_HOURS = 26 * HOURS_PER_WEEK
NUM_SALTS = 64


def block_index(ts: str = "ts", shift_hours: int = 0) -> Column:
    """Return the index of the block containing the timestamp column ``ts`` plus ``shift_hours``."""
    return expr(
        f"floor((unix_seconds({ts}) + {shift_hours * SECONDS_PER_HOUR}) / {BLOCK_HOURS * SECONDS_PER_HOUR})"
    )


def with_block(rows: DataFrame) -> DataFrame:
    """Add ``block`` if it is missing. Reusing an existing column lets Spark preserve partitioning on it."""
    return rows if "block" in rows.columns else rows.withColumn("block", block_index())


def prefilter_null_join_keys(
    rows: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Filter out null join keys before joining rows to their own block summaries.

    Otherwise the join would add these null filters to one side only. The two plans would then differ, and Spark
    would compute the rows twice instead of reusing their shuffle.
    """
    return rows.where(" AND ".join(f"{name} IS NOT NULL" for name in (*keys, "block")))


def block_window(
    keys: Sequence[str] = SERIES_KEY, order: Column | str = "ts"
) -> WindowSpec:
    """Return a window partitioned by ``keys`` and block, ordered by time by default."""
    return Window.partitionBy(*keys, "block").orderBy(order)


def pack_blocks(
    hours: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    known_if: str = "value IS NOT NULL",
) -> DataFrame:
    """Aggregate to one row per group and block, with ``min_hour``, ``max_hour`` and the array ``known``.

    ``known`` holds the rows matching the SQL predicate ``known_if``, in time order, as structs of the epoch ``hour``
    and the other columns. There must be at most one row per group and hour, which bounds the array by the block length.
    """
    value_columns = [
        name for name in hours.columns if name not in (*keys, "block", "ts")
    ]
    point_expr = f"if({known_if}, struct(hour, {', '.join(value_columns)}), NULL)"
    return (
        with_block(hours)
        .withColumn("hour", epoch_hour("ts"))
        .groupBy(*keys, "block")
        .agg(
            F.min("hour").alias("min_hour"),
            F.max("hour").alias("max_hour"),
            expr(f"sort_array(collect_list({point_expr}))").alias("known"),
        )
    )


def join_per_series(
    rows: DataFrame, per_series: DataFrame, spread_by: str = "ts"
) -> DataFrame:
    """Inner-join a one-row-per-series DataFrame to ``rows``, salting the join key to avoid skew."""
    salted = rows.withColumn("salt", pmod(F.hash(spread_by), NUM_SALTS))
    replicated = per_series.selectExpr(
        "*", f"explode(sequence(0, {NUM_SALTS - 1})) AS salt"
    )
    return salted.join(replicated, [*SERIES_KEY, "salt"]).drop("salt")


def replicate_to_blocks(per_series: DataFrame, rows: DataFrame) -> DataFrame:
    """Replicate a one-row-per-series DataFrame to each block in ``rows``, avoiding hot keys when combining them."""
    # Aliasing creates new column references, so the result can be cogrouped with the rows it was derived from.
    blocks = rows.select(
        *[col(name).alias(name) for name in SERIES_KEY], block_index().alias("block")
    ).distinct()
    return blocks.join(per_series.hint("merge"), list(SERIES_KEY))


def latest_rows(
    rows: DataFrame, count: int, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Return the latest ``count`` rows of each group by ``ts``.

    Spark applies a limit of up to 1,000 rows before the shuffle, so the size of a group does not matter.
    For larger counts, see :func:`with_position`.
    """
    recency = row_number().over(Window.partitionBy(*keys).orderBy(desc("ts")))
    return (
        rows.withColumn("recency", recency).where(f"recency <= {count}").drop("recency")
    )


def trailing_hours(
    rows: DataFrame, hours: int, series_ends: DataFrame | None = None
) -> DataFrame:
    """Return the rows at most ``hours`` hours before the last row of their series.

    ``series_ends`` optionally provides each series' last ``ts``. Broadcasting it avoids shuffling ``rows``.
    """
    cutoffs = (
        (rows if series_ends is None else series_ends)
        .groupBy(*SERIES_KEY)
        .agg(add_hours(F.max("ts"), -hours).alias("from_ts"))
        .withColumn(
            "block",
            explode(sequence(block_index("from_ts"), block_index("from_ts", hours))),
        )
    )
    return (
        with_block(rows)
        .join(cutoffs, [*SERIES_KEY, "block"])
        .where("ts >= from_ts")
        .select(rows.columns)
    )


def with_overlap_hours(rows: DataFrame, before: int, after: int = 0) -> DataFrame:
    """Extend each block with overlap rows from the preceding ``before`` hours and the following ``after`` hours.

    Adds ``block`` and the overlap flag ``borrowed``. Drop the overlap rows after applying window functions.
    """
    blocks = sequence(block_index(shift_hours=-after), block_index(shift_hours=before))
    return rows.withColumn("block", explode(blocks)).withColumn(
        "borrowed", col("block") != block_index()
    )


def with_overlap_rows(
    rows: DataFrame, count: int, tasks: int | None = None
) -> DataFrame:
    """Extend each block with at least the preceding ``count`` rows, regardless of their age.

    Adds ``block`` and the overlap flag ``borrowed``. Drop the overlap rows after applying window functions.
    ``tasks`` sets the number of shuffle partitions and defaults to the session setting.
    """
    repartition_args = (
        (tasks, *SERIES_KEY, "block") if tasks else (*SERIES_KEY, "block")
    )
    payload_columns = [
        name for name in rows.columns if name not in (*SERIES_KEY, "block")
    ]
    partitioned = with_block(rows).repartition(*repartition_args)
    tails = (
        latest_rows(partitioned, count, (*SERIES_KEY, "block"))
        .groupBy(*SERIES_KEY, "block")
        .agg(collect_list(struct(*payload_columns)).alias("tail"))
    )
    # Compute each tail's offset within the series' concatenated tails. A tail has at most `count` rows, so one
    # that overlaps the last `count` rows before a block starts fewer than `2 * count` rows back.
    series_window = Window.partitionBy(*SERIES_KEY)
    start_offset = F.sum(size("tail")).over(series_window.orderBy("block")) - size(
        "tail"
    )
    preceding_tails = collect_list("tail").over(
        series_window.orderBy("start").rangeBetween(1 - 2 * count, -1)
    )
    overlap_rows = (
        tails.withColumn("start", start_offset)
        .withColumn("in_reach", flatten(preceding_tails))
        .selectExpr(*SERIES_KEY, "block", "inline(in_reach)", "true AS borrowed")
        .repartition(*repartition_args)
    )
    return partitioned.withColumn("borrowed", lit(False)).unionByName(overlap_rows)


def with_position(
    rows: DataFrame, keys: Sequence[str] = SERIES_KEY, last: int | None = None
) -> DataFrame:
    """Add ``position``, the zero-based row index within the group by ``ts``, and ``group_rows``, the group size.

    If ``last`` is set, only that many rows at the end of each group are kept, and earlier blocks are never
    sorted.
    """
    block_rows = prefilter_null_join_keys(with_block(rows), keys)
    group_window = Window.partitionBy(*keys)
    offsets = (
        block_rows.groupBy(*keys, "block")
        .agg(F.count("*").alias("block_rows"))
        .withColumns(
            {
                "rows_through": F.sum("block_rows").over(group_window.orderBy("block")),
                "group_rows": F.sum("block_rows").over(group_window),
            }
        )
    )
    if last is not None:
        offsets = offsets.where(f"group_rows - rows_through < {last}")
    position = expr("rows_through - block_rows - 1") + row_number().over(
        block_window(keys)
    )
    indexed = (
        block_rows.join(offsets.hint("shuffle_hash"), [*keys, "block"])
        .withColumn("position", position)
        .select(*rows.columns, "position", "group_rows")
    )
    return (
        indexed if last is None else indexed.where(f"group_rows - position <= {last}")
    )


def with_running_totals(rows: DataFrame, **totals: str) -> DataFrame:
    """For each ``name=column``, add the column's cumulative sum per series, up to and including ``ts``."""
    block_rows = prefilter_null_join_keys(with_block(rows))
    prior_blocks = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_totals = (
        block_rows.groupBy(*SERIES_KEY, "block")
        .agg(*[F.sum(column).alias(name) for name, column in totals.items()])
        .withColumns(
            {name: coalesce(F.sum(name).over(prior_blocks), lit(0)) for name in totals}
        )
    )
    running_totals = {
        name: col(name) + F.sum(column).over(block_window())
        for name, column in totals.items()
    }
    return (
        block_rows.join(prior_totals.hint("shuffle_hash"), [*SERIES_KEY, "block"])
        .withColumns(running_totals)
        .select(*rows.columns, *totals)
    )
