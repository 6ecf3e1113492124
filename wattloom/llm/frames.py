"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from wattloom.llm.arrays import iter_slice_bounds
from wattloom.session import apply_runtime_settings
from wattloom.sources.files import new_scratch_path, scratch_folder
from wattloom.sources.parquet import WriteResult, write_parquet

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

StageFn = Callable[..., WriteResult]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory, capping Arrow batches at 8 MB unless already configured."""
    if apply_runtime_settings(spark).conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, "8m")
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(column: str | Column) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[str | Column], Column]:
    """Build a column function that applies ``func`` to bounded slices of texts, treating nulls as empty strings."""

    @arrow_udf(return_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[start:stop]) for start, stop in iter_slice_bounds(texts)]
        )

    return lambda column: text_udf(text_or_empty(column))


@contextmanager
def staging(spark: SparkSession) -> Iterator[StageFn]:
    """Yield a function that writes a DataFrame to shared scratch storage, where it is kept until the context exits.

    Staging truncates the lineage, and the staged data survives executor loss.
    """
    with scratch_folder(spark) as folder:
        counter = count()
        yield lambda df, **metrics: write_parquet(
            df, f"{folder}/{next(counter)}", **metrics
        )


def materialize(df: DataFrame, **metrics: str) -> WriteResult:
    """Write data to shared scratch storage that must outlive the operator because its result reads from it."""
    return write_parquet(df, new_scratch_path(df.sparkSession, "corpus"), **metrics)


def broadcast_if_small(write_result: WriteResult) -> DataFrame:
    """Return the written DataFrame for use in a join, with a broadcast hint if it is small."""
    return broadcast(write_result.rows) if write_result.is_small else write_result.rows


def skew_safe_join(
    df: DataFrame, agg_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with a per-key aggregate in a way that lets Spark split skewed keys.

    Spark's skew join optimisation requires a plain shuffle on both sides. Adding a second join key prevents the
    join from reusing the aggregate's shuffle.
    """
    df, agg_df = (side.withColumn("key_hash", F.hash(key)) for side in (df, agg_df))
    return df.join(agg_df, [key, "key_hash"], how).drop("key_hash")


def hash_sample(df: DataFrame, size: int) -> DataFrame:
    """Return up to ``size`` distinct rows with the smallest hashes.

    A hash prefilter first reduces the input to a small multiple of ``size``, regardless of the number of tasks.
    """
    row_hash = xxhash64(*df.columns)
    cutoff = (4 * size / max(df.count(), 1) - 0.5) * 2.0**64
    return df.where(row_hash <= cutoff).distinct().orderBy(row_hash).limit(size)


def deduplicate_by_id(df: DataFrame, id_column: str, *order_by: str) -> DataFrame:
    """Drop rows with a null id and keep the greatest row per id, ordered by the ``order_by`` columns.

    If there are no duplicates, only the ids are shuffled.
    """
    df = df.where(col(id_column).isNotNull())
    if df.groupBy(id_column).count().where("count > 1").isEmpty():
        return df
    return (
        df.groupBy(id_column)
        .agg(max_by(struct("*"), struct(*order_by)).alias("row"))
        .select("row.*")
    )


def with_prefix_sums(
    df: DataFrame,
    stage: StageFn,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    **amounts: Column,
) -> DataFrame:
    """Add one column per keyword argument, holding the sum of its expression over the group's preceding rows.

    Rows are range-partitioned and summed per partition, so a single group can span the whole cluster. Grouping
    columns must not be null, and ``df`` is evaluated twice.
    """
    partitioned = stage(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "range", spark_partition_id()
        )
    ).rows
    keys = [*group_by, "range"]
    preceding_ranges = (
        Window.partitionBy(*group_by)
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    range_offsets = (
        partitioned.groupBy(*keys)
        .agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
        .withColumns(
            {name: zeroifnull(F.sum(name).over(preceding_ranges)) for name in amounts}
        )
    )
    totals = {
        name: col(name) + zeroifnull(F.sum(amount).over(preceding_rows))
        for name, amount in amounts.items()
    }
    return partitioned.join(range_offsets, keys).withColumns(totals).drop("range")
