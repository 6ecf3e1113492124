"""Partition sizing based on row counts.

Spark sizes shuffle partitions by compressed bytes and caps their number at a fixed setting. Load data takes about ten
bytes per row in a shuffle but hundreds in a sort, so these partitions grow with the input until they spill.
"""

import math

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 500_000
_MIN_ROWS_PER_TASK = 10_000


def choose_num_partitions(spark: SparkSession, count: int) -> int:
    """Choose enough partitions to sort ``count`` rows in memory, using all cores if the input is large enough."""
    min_partitions = min(
        spark.sparkContext.defaultParallelism, count // _MIN_ROWS_PER_TASK + 1
    )
    return max(min_partitions, math.ceil(count / ROWS_PER_TASK))


def spread(rows: DataFrame, count: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into enough partitions to sort ``count`` rows in memory."""
    return rows.repartition(choose_num_partitions(rows.sparkSession, count), *keys)
