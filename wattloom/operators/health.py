"""Feed health monitoring: failed polls and outages in the readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, count, isnull, lag, transform, when

from wattloom.functions.clock import MICROS_PER_HOUR, epoch_hour, parse_iso_timestamp
from wattloom.operators.blocks import block_window, join_per_series, with_overlap_rows
from wattloom.schemas import BIGINT, BOOLEAN, SERIES_KEY, STRING, TIMESTAMP, layout

POLL_OUTCOMES = layout(
    "poll_outcomes",
    ("request_no",),
    request_no=BIGINT,
    series_id=STRING,
    good=BOOLEAN,
    newest_reading=TIMESTAMP,
)

POLL_HEALTH = layout(
    "poll_health",
    SERIES_KEY,
    series_id=STRING,
    polls=BIGINT,
    failed_polls=BIGINT,
    last_good_request=BIGINT,
    failures_since=BIGINT,
    newest_reading=TIMESTAMP,
)

OUTAGES = layout(
    "outages",
    (*SERIES_KEY, "last_seen"),
    series_id=STRING,
    last_seen=TIMESTAMP,
    resumed_at=TIMESTAMP,
    silent_seconds=BIGINT,
)


def extract_poll_outcomes(parsed_responses: DataFrame) -> DataFrame:
    """Return each parsed response's success flag and the timestamp of its latest non-null value."""
    timestamps = transform(
        "entries",
        lambda entry: when(
            entry.value.isNotNull(), parse_iso_timestamp(entry.start_date)
        ),
    )
    return parsed_responses.select(
        "request_no",
        *SERIES_KEY,
        isnull("problem").alias("good"),
        array_max(timestamps).alias("newest_reading"),
    )


def get_unresolved_failures(failures: DataFrame, health: DataFrame) -> DataFrame:
    """Return the failed polls with no later successful poll in their series. Other failures are no longer needed."""
    last_success = health.select(*SERIES_KEY, "last_good_request")
    return (
        join_per_series(failures, last_success, spread_by="request_no")
        .where("last_good_request IS NULL OR request_no > last_good_request")
        .select(failures.columns)
    )


def update_poll_health(
    health: DataFrame, outcomes: DataFrame, failures: DataFrame
) -> DataFrame:
    """Return updated health rows for series with new ``outcomes``. ``failures`` must include all unresolved failures.

    Failures are stored individually because a late-arriving successful poll can split a run of failures.
    """
    existing = health.drop("failures_since").join(
        outcomes.select(*SERIES_KEY).distinct(), list(SERIES_KEY), "left_semi"
    )
    incoming = outcomes.selectExpr(
        *SERIES_KEY,
        "1L AS polls",
        "if(good, 0L, 1L) AS failed_polls",
        "if(good, request_no, NULL) AS last_good_request",
        "newest_reading",
    )
    totals = (
        existing.unionByName(incoming)
        .groupBy(*SERIES_KEY)
        .agg(
            *[F.sum(name).alias(name) for name in ("polls", "failed_polls")],
            *[
                F.max(name).alias(name)
                for name in ("last_good_request", "newest_reading")
            ],
        )
    )
    unresolved = (
        get_unresolved_failures(failures, totals)
        .groupBy(*SERIES_KEY)
        .agg(count("*").alias("failures_since"))
    )
    return (
        totals.join(unresolved, list(SERIES_KEY), "left")
        .fillna(0, ["failures_since"])
        .select(POLL_HEALTH.columns)
    )


def detect_outages(readings: DataFrame) -> DataFrame:
    """Find every gap of more than an hour between consecutive readings of a series.

    Such a gap cannot fit within one clock hour, so each hour is first aggregated to its min and max timestamp.
    """
    hour_bounds = (
        readings.groupBy(*SERIES_KEY, epoch_hour("ts").alias("hour"))
        .agg(F.min("ts").alias("ts"), F.max("ts").alias("until"))
        .drop("hour")
    )
    gap_micros = "unix_micros(ts) - unix_micros(last_seen)"
    return (
        with_overlap_rows(hour_bounds, 1)
        .withColumn("last_seen", lag("until").over(block_window()))
        .where(f"NOT borrowed AND {gap_micros} > {MICROS_PER_HOUR}")
        .selectExpr(
            *SERIES_KEY,
            "last_seen",
            "ts AS resumed_at",
            f"({gap_micros}) div 1000000 AS silent_seconds",
        )
    )
