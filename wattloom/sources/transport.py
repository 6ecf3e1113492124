"""Transports that turn a DataFrame of request ranges into a DataFrame of replies.

A transport returns one row per ``(series_id, range_start, range_end)``, adding ``request_no``, ``fetched_at``,
``status`` (null after a timeout) and ``body``. Failed requests are returned as rows, not raised as exceptions.
"""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    row_number,
    shiftrightunsigned,
    spark_partition_id,
    timestamp_micros,
    xxhash64,
)

from wattloom.defaults import REQUEST_OFFSET
from wattloom.schemas import LANDED_REPLIES, RANGE_KEY

Transport = Callable[[DataFrame], DataFrame]
# Requests one series between a start and an end time, and returns the status and body.
Fetch = Callable[[str, datetime, datetime], tuple[int | None, str | None]]

# Request numbers are computed as: timestamp in microseconds * MAX_CONNECTIONS + connection index.
MAX_CONNECTIONS = 1_024

# The service's name for measured load, as opposed to its own forecasts.
MEASURED_LOAD = "REALISED"
HTTP_UNAUTHORIZED = 401


@dataclass(frozen=True)
class OfflineTransport:
    """A transport that serves requests by joining them with stored data.

    Each call scans that data and lost replies are free to recompute, so all ranges are requested in a single call.
    """

    answer: Transport

    def __call__(self, ranges_df: DataFrame) -> DataFrame:
        return self.answer(ranges_df)


def replay_transport(recorded_df: DataFrame) -> Transport:
    """Build a transport that replays each range's latest recorded attempt. Unrecorded ranges appear as timeouts."""
    attempt_rank = row_number().over(
        Window.partitionBy(*RANGE_KEY).orderBy(desc("request_no"))
    )
    latest_attempts_df = (
        recorded_df.withColumn("attempt", attempt_rank)
        .where("attempt = 1")
        .hint("merge")
    )
    # Downstream steps identify replies by request number, so unrecorded ranges get a synthetic negative one.
    request_no = coalesce("request_no", -shiftrightunsigned(xxhash64(*RANGE_KEY), 1))

    def transport(ranges_df: DataFrame) -> DataFrame:
        replies_df = ranges_df.join(latest_attempts_df, list(RANGE_KEY), "left")
        return replies_df.withColumn("request_no", request_no).select(
            LANDED_REPLIES.columns
        )

    return OfflineTransport(transport)


def per_request_transport(
    connect: Callable[[], Fetch], connections: int = 8
) -> Transport:
    """Build a transport that fetches on the executors, in ``connections`` tasks that each call ``connect`` once."""
    if not 1 <= connections <= MAX_CONNECTIONS:
        raise ValueError(f"connections must be between 1 and {MAX_CONNECTIONS}")

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fetch, clock_micros = None, 0
        for batch in batches:
            fetch = connect() if fetch is None else fetch
            # Response bodies are large, so yield each one to Spark before sending the next request.
            for row_index, request in enumerate(batch.to_pylist()):
                status, body = fetch(*request.values())
                clock_micros = max(clock_micros + 1, time.time_ns() // 1_000)
                reply_columns = [
                    pa.array([clock_micros]),
                    pa.array([status], pa.int32()),
                    pa.array([body], pa.string()),
                ]
                yield pa.record_batch(
                    batch.slice(row_index, 1).columns + reply_columns,
                    [*RANGE_KEY, "clock", "status", "body"],
                )

    def transport(ranges_df: DataFrame) -> DataFrame:
        schema = "series_id STRING, range_start TIMESTAMP, range_end TIMESTAMP, clock BIGINT, status INT, body STRING"
        return (
            ranges_df.select(*RANGE_KEY)
            .repartition(connections, *RANGE_KEY)
            .mapInArrow(fetch_partition, schema)
            .withColumn(
                "request_no", col("clock") * MAX_CONNECTIONS + spark_partition_id()
            )
            .withColumn("fetched_at", timestamp_micros("clock"))
            .select(LANDED_REPLIES.columns)
        )

    return transport


@dataclass(frozen=True)
class MeteringService:
    """A client for an HTTP service that uses OAuth 2 client credentials. ``data_url`` may contain ``{series_id}``.

    Use it as ``per_request_transport(service.connect)``. Requires the ``requests`` package on the executors.
    """

    data_url: str
    token_url: str
    client_id: str
    client_secret: str = field(repr=False)
    timeout_seconds: float = 60

    def connect(self) -> Fetch:
        import requests

        session = requests.Session()
        request_tz = datetime.strptime(REQUEST_OFFSET, "%z").tzinfo

        def authenticate() -> None:
            token_response = session.post(
                self.token_url,
                data={"grant_type": "client_credentials"},
                auth=(self.client_id, self.client_secret),
                timeout=self.timeout_seconds,
            )
            token_response.raise_for_status()
            session.headers["Authorization"] = (
                f"Bearer {token_response.json()['access_token']}"
            )

        def fetch(
            series_id: str, start: datetime, end: datetime
        ) -> tuple[int | None, str | None]:
            url = self.data_url.format(series_id=quote(series_id, safe=""))
            start_iso, end_iso = (
                bound.astimezone(request_tz).isoformat(timespec="seconds")
                for bound in (start, end)
            )
            query = {
                "type": MEASURED_LOAD,
                "start_date": start_iso,
                "end_date": end_iso,
            }
            try:
                response = session.get(url, params=query, timeout=self.timeout_seconds)
                if response.status_code == HTTP_UNAUTHORIZED:
                    authenticate()
                    response = session.get(
                        url, params=query, timeout=self.timeout_seconds
                    )
            except requests.HTTPError as auth_error:
                response = auth_error.response
            except requests.RequestException:
                return None, None
            return response.status_code, response.text

        authenticate()
        return fetch
