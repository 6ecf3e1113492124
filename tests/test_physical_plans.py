"""Tests for the physical plan properties that the queries need in order to scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tests.building import ts_at
from wattloom.operators import blocks
from wattloom.operators.features import build_features
from wattloom.operators.filling import fill_hours
from wattloom.operators.hourly import with_hourly_mean
from wattloom.plans import accuracy, cleaning, dashboard, quality
from wattloom.plans.fetching import failed_range_retry_plan
from wattloom.schemas import HISTORY
from wattloom.sources import parquet

LAZY_QUERIES = [
    query
    for module in (accuracy, cleaning, dashboard, quality)
    for query in vars(module).values()
    if getattr(query, "__module__", None) == module.__name__
]


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=lambda query: query.__name__)
def test_plan_has_no_python_udf_cross_join_or_single_partition(
    spark, small_dir, plan_of, query
):
    forbidden_pattern = "Python|InPandas|InArrow|Cartesian|NestedLoop|SinglePartition"
    assert not re.search(forbidden_pattern, plan_of(query(spark, small_dir)))


def test_cleaning_prunes_columns_scans_once_and_aggregates_before_shuffle(
    spark, small_dir, plan_of
):
    cleaned_df = cleaning.clean_readings(spark, small_dir)
    assert "ReadSchema: struct<series_id:string,ts:timestamp,value:double>" in plan_of(
        cleaned_df, "formatted"
    )
    cleaned_df.collect()
    plan = plan_of(cleaned_df)
    assert plan.count("FileScan") == 1
    assert "partial_avg" in plan.partition("FileScan")[0].rpartition("Exchange")[2]


def test_features_scan_and_shuffle_history_once(spark, small_dir, plan_of):
    features_df = build_features(
        spark.read.parquet(f"{small_dir}/load_history.parquet")
    )
    features_df.collect()
    plan = plan_of(features_df)
    assert plan.count("FileScan") == 1
    assert "Exchange" not in plan.partition("Union")[0]


def test_retry_planning_parses_responses_once(spark, small_dir, plan_of):
    ranges_df = failed_range_retry_plan(spark, small_dir)
    assert ranges_df.collect()
    assert plan_of(ranges_df).count("from_json") == 1


def test_period_filters_are_pushed_down(spark, small_dir, plan_of):
    plan = plan_of(dashboard.backtest_period_traces(spark, small_dir), "formatted")
    assert (
        len(
            re.findall(
                r"PushedFilters: .*GreaterThanOrEqual\(ts.*LessThanOrEqual\(ts", plan
            )
        )
        == 2
    )


@pytest.mark.parametrize("operator", [fill_hours, build_features, blocks.with_position])
def test_long_series_is_distributed_across_partitions(spark, operator):
    num_hours = 40 * blocks.BLOCK_HOURS
    series_df = spark.range(num_hours).selectExpr(
        "'hot' series_id", "timestamp_seconds(3600 * id) ts", "sin(id) value"
    )
    partition_ids = (
        operator(series_df).withColumn("task", spark_partition_id()).toArrow()["task"]
    )
    assert (
        max(partition_ids.value_counts().field("counts").to_pylist())
        <= num_hours * 2 / 3
    )


def test_skew_join_splits_heavily_duplicated_hour(spark, plan_of):
    skew_session = spark.newSession()
    skew_session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    skew_session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    readings_df = skew_session.range(0, 100_000, numPartitions=4).selectExpr(
        "'hot' AS series_id",
        "timestamp_seconds(if(id % 100 = 0, 900 * id, 0)) AS ts",
        "sin(id) AS value",
    )
    joined_df = with_hourly_mean(readings_df)
    assert joined_df.toArrow().num_rows == 100_000
    assert "skew=true" in plan_of(joined_df)
