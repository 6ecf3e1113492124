"""Replay a stored table into a streaming job to backfill historical data."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

DEFAULT_NUM_BATCHES = 3
_PERCENTILE_ACCURACY = 100
# A batch may be written by only a few tasks. Small row groups let the stream read it with full parallelism.
_ROW_GROUP_OPTIONS = {"parquet.block.size": 2**20}


def replay_to_inbox(
    df: DataFrame, inbox: str, order_by: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> Iterator[int]:
    """Write ``df`` to ``inbox`` in roughly equal batches, in ascending order of a timestamp or integer column.

    Yields the batch index after each write so the caller can run the job. Rows where ``order_by`` is null
    go in the first batch.
    """
    order_col = col(order_by)
    data_type = df.schema[order_by].dataType
    fractions = [i / num_batches for i in range(1, num_batches + 1)]
    quantiles = (
        df.agg(
            percentile_approx(order_col.cast("bigint"), fractions, _PERCENTILE_ACCURACY)
        ).first()[0]
        or []
    )
    bounds = [lit(quantile).cast(data_type) for quantile in quantiles[:-1]]
    lower_filters = [lit(True), *[order_col > bound for bound in bounds]]
    upper_filters = [
        *[order_col.isNull() | (order_col <= bound) for bound in bounds],
        lit(True),
    ]
    for batch_index, (lower_filter, upper_filter) in enumerate(
        zip(lower_filters, upper_filters)
    ):
        df.where(lower_filter & upper_filter).write.options(**_ROW_GROUP_OPTIONS).mode(
            "append"
        ).parquet(inbox)
        yield batch_index
