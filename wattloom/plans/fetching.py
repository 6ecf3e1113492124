"""Queries that plan API requests, land the raw responses and parse them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from wattloom.jobs import fetching
from wattloom.operators import ranges
from wattloom.plans.folder import AS_OF, DataFolder
from wattloom.schemas import (
    BACKFILL_REPLIES,
    BACKFILL_SPANS,
    HISTORY,
    POLL_REPLIES,
    RANGE_KEY,
)
from wattloom.sources.hourly_csv import read_hourly_csv
from wattloom.sources.replies import (
    HTTP_OK,
    count_problems,
    flatten_replies,
    parse_replies,
    read_both_feeds,
    read_replies,
    rejects_of,
)
from wattloom.sources.transport import replay_transport


def plan_backfill_requests(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Split each pending backfill span into 180-day API request ranges."""
    return ranges.backfill_ranges(DataFolder(spark, data_dir).read(BACKFILL_SPANS), now)


def plan_poll_requests(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the latest stored hour of each series and the overlapping range to request in the next poll."""
    data = DataFolder(spark, data_dir)
    return ranges.poll_ranges(data.read(HISTORY), data.read(BACKFILL_SPANS), now)


def failed_range_retry_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan retries for the intervals still missing after failed backfill requests."""
    responses = read_replies(
        spark, DataFolder(spark, data_dir).path(BACKFILL_REPLIES), BACKFILL_REPLIES
    )
    attempts = parse_replies(responses).withColumn("good", isnull("problem"))
    return ranges.retry_ranges(attempts).toDF("series_id", "retry_start", "retry_end")


def fetch_and_land_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refetch each recorded range through the replay transport and summarize the landed responses."""
    data = DataFolder(spark, data_dir)
    responses = data.read(BACKFILL_REPLIES)
    return fetching.fetch_ranges_to_landing(
        responses, replay_transport(responses), data.output("landing"), data.reports
    ).selectExpr(
        *RANGE_KEY,
        "request_no",
        "status",
        "bigint(octet_length(body)) AS body_bytes",
        f"status <=> {HTTP_OK} AS ok",
    )


def flatten_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all recorded responses into one table of typed readings with UTC timestamps."""
    data = DataFolder(spark, data_dir)
    readings = fetching.flatten_payloads(
        spark,
        data.path(BACKFILL_REPLIES),
        data.path(POLL_REPLIES),
        data.output("readings"),
        data.reports,
    )
    return readings.rows.select("feed", "request_no", "pos", "series_id", "ts", "value")


def reply_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize parsing rejects by feed, series and reason, with the affected response count and latest request."""
    data = DataFolder(spark, data_dir)
    responses = read_both_feeds(
        spark, data.path(BACKFILL_REPLIES), data.path(POLL_REPLIES)
    )
    return count_problems(rejects_of(flatten_replies(responses)))


def backfill_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the recorded backfill to CSV as a gap-filled hourly series and read it back."""
    data = DataFolder(spark, data_dir)
    csv_path = data.output("hourly_csv")
    fetching.backfill_to_csv(spark, data.path(BACKFILL_REPLIES), csv_path, data.reports)
    return read_hourly_csv(spark, csv_path).toDF(
        "series_id", "start_date", "avg_value_hourly"
    )
