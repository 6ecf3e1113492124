"""Generate small datasets with far more edge cases than real data has.

All data is synthetic, including the malformed response bodies and CSV lines.
"""

import json
import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

from tests.building import utc, write_parquet_file
from wattloom import schemas

HOUR = timedelta(hours=1)
QUARTER = timedelta(minutes=15)

# Series ID -> (first hour, length in hours). The series cover both DST transitions and a year boundary.
SERIES = {
    "north": (utc("2024-11-20"), 1_900),
    "north ": (utc("2024-12-05 07:00"), 1_100),
    "NORTH": (utc("2025-03-10"), 1_200),
    'Quai "Sud", été': (utc("2024-10-05"), 700),
    " #two\nlines\\": (utc("2026-04-01"), 430),
    "": (utc("2025-01-01"), 200),
    "one hour": (utc("2025-01-02"), 1),
}

MALFORMED_BODIES = [
    None,
    "",
    "<html>down</html>",
    '{"short_term":[{"values":[',
    "{} trailing",
    "{}}",
    "{'short_term':[]}",
]
EMPTY_BODIES = [
    "{}",
    '{"short_term":null}',
    '{"short_term":[]}',
    '{"short_term":[null]}',
    '{"short_term":[{}]}',
]
INVALID_DATE_ENTRIES = [
    None,
    {},
    {"start_date": "soon", "value": 1},
    {"start_date": "2025-02-30T10:00:00Z", "value": 1},
]
MALFORMED_CSV_LINES = [
    None,
    "",
    "2025-01-01 00",
    "2025-02-30 00:00:00+00:00,1",
    "2025-01-01 00:00:00+00:00;1,5",
    "2025-01-01 00:00:00+00:00,1e3",
    "2025-01-01 00:00:00+00:00,NaN",
    "2025-01-01 00:00:00+00:00,1,2",
    " 2025-01-01 00:00:00+00:00,1",
    "2025-01-01 00:00:00,1",
]
PERIODS = [
    ("winter", utc("2024-12-21"), utc("2025-01-20")),
    ("l'année", utc("2025-01-01"), utc("2025-12-31")),
    ("instant", utc("2025-01-02"), utc("2025-01-02")),
    ("reversed", utc("2025-01-09"), utc("2025-01-05")),
    ("long reversed", utc("2025-01-20"), utc("2024-12-01")),
    ("too early", utc("2019-01-01"), utc("2019-02-01")),
]


class _DataGenerator(random.Random):
    def load(self, ts: datetime, missing_rate: float = 0.0) -> float | None:
        if self.random() < missing_rate:
            return self.choice([None, math.nan])
        if self.random() < 0.02:
            return self.choice([0.0, -25.5])
        return round(
            500 + 200 * math.sin(math.tau * ts.hour / 24) + self.gauss(0, 20), 2
        )

    def with_holes(
        self,
        start: datetime,
        n_steps: int,
        step: timedelta,
        gap_rate: float,
        max_gap: int,
    ) -> list[datetime]:
        timestamps, index = [], 0
        while index < n_steps:
            timestamps.append(start + index * step)
            index += 1 + (
                self.choice([1, 2, self.randint(1, max_gap)])
                if self.random() < gap_rate
                else 0
            )
        return timestamps

    def stretch(self, max_hours: int) -> tuple[str, datetime, int]:
        series_id = self.choice(list(SERIES))
        start, hours = SERIES[series_id]
        return (
            series_id,
            start + self.randint(-30, hours + 10) * HOUR,
            self.randint(1, max_hours),
        )

    def readings(
        self, start: datetime, hours: int
    ) -> list[tuple[datetime, float | None]]:
        timestamps = self.with_holes(
            start, 4 * hours - self.randint(0, 3), QUARTER, 0.03, 30
        )
        timestamps = [
            (
                ts + timedelta(seconds=self.choice([30, 60]))
                if self.random() < 0.02
                else ts
            )
            for ts in timestamps
        ]
        return [
            (ts, self.load(ts, 0.05))
            for ts in timestamps + self.sample(timestamps, len(timestamps) // 20)
        ]

    def reply(self, start: datetime, hours: int) -> tuple[int | None, str | None]:
        tz = timezone(timedelta(minutes=self.choice([0, 60, 120, -210])))
        entries = [
            (
                {
                    "start_date": ts.astimezone(tz).isoformat().replace("+00:00", "Z"),
                    "value": value,
                }
                if value is None or not math.isnan(value)
                else {"start_date": ts.isoformat()}
            )
            for ts, value in self.readings(start, hours)
        ]
        entries.insert(self.randint(0, len(entries)), self.choice(INVALID_DATE_ENTRIES))
        forecast_block = {"values": [{"start_date": start.isoformat(), "value": 9_999}]}
        body = json.dumps(
            {"short_term": [{"type": "measured", "values": entries}, forecast_block]}
        )
        failures = [
            (500, body),
            (None, body),
            (200, self.choice(MALFORMED_BODIES)),
            (200, self.choice(EMPTY_BODIES)),
        ]
        return self.choice(failures) if self.random() < 0.4 else (200, body)

    def forecast(self, ts: datetime) -> tuple[float | None, ...]:
        """Return a point forecast and interval bounds that are inverted about half the time."""
        return tuple(self.load(ts, 0.05) for _ in range(3))

    def repeat_some(self, rows: list) -> list:
        return rows + self.sample(rows, len(rows) // 8)


def _generate_history(gen: _DataGenerator) -> list[tuple]:
    rows = [
        ("all empty", utc("2025-01-01") + hour * HOUR, None, None)
        for hour in (0, 1, 150)
    ]
    rows += [
        ("stuck", utc("2024-12-10") + hour * HOUR, 1_977.1, "meter")
        for hour in range(800)
    ]
    rows += [
        ("far apart", ts, value, "meter")
        for ts, value in ((utc("2022-06-01"), 1.0), (utc("2023-01-01"), 7.0))
    ]
    for series_id, (start, hours) in SERIES.items():
        timestamps = gen.with_holes(start, hours, HOUR, 0.004, 250)
        rows += [
            (series_id, ts, gen.load(ts, 0.001), gen.choice(["meter", None]))
            for ts in timestamps
        ]
        rows.append((series_id, start - 60 * HOUR, math.nan, "meter"))
    return rows + [("NORTH", utc("2025-05-04"), None, "meter")]


def _generate_readings(gen: _DataGenerator) -> list[tuple]:
    unaligned_ts = utc("2025-01-01 00:07")
    rows = [
        ("undated", None, 1.0, 0, 0, unaligned_ts),
        ("off grid", unaligned_ts, 1.0, 0, 1, unaligned_ts),
    ]
    for request_no in range(2**40, 2**40 + 25):
        series_id, start, hours = gen.stretch(300)
        fetched_at = start + (hours + gen.randint(0, 9)) * HOUR
        readings = gen.readings(start, hours) + [(None, 5.0)]
        rows += [
            (series_id, ts, value, request_no, pos, fetched_at)
            for pos, (ts, value) in enumerate(readings)
        ]
    return gen.repeat_some(rows)


def _generate_backfill_responses(gen: _DataGenerator) -> list[tuple]:
    time_ranges = gen.repeat_some([gen.stretch(300) for _ in range(40)])
    rows = [
        (
            request_no,
            series_id,
            start,
            start + hours * HOUR,
            utc("2026-04-19"),
            *gen.reply(start, hours),
        )
        for request_no, (series_id, start, hours) in enumerate(time_ranges)
    ]
    bounds = [
        ("2020-01-01", "2020-06-01"),
        ("2020-06-01", "2021-03-01"),
        ("2022-01-02", "2022-01-01"),
    ]
    return rows + [
        (100 + i, "lost", utc(lo), utc(hi), utc(hi), 503)
        for i, (lo, hi) in enumerate(bounds)
    ]


def _generate_poll_responses(gen: _DataGenerator) -> list[tuple]:
    time_ranges = [gen.stretch(60) for _ in range(40)]
    time_ranges += [
        (series_id, start + (hours - 20) * HOUR, 50)
        for series_id, (start, hours) in SERIES.items()
    ] * 2
    rows = [
        (7 * i, series_id, start + hours * HOUR, *gen.reply(start, hours))
        for i, (series_id, start, hours) in enumerate(time_ranges)
    ]
    rows += [
        (1_000 + i, "silent", utc("2026-01-01"), 200, body)
        for i, body in enumerate(MALFORMED_BODIES)
    ]
    return gen.repeat_some(rows)


def _generate_csv_lines(gen: _DataGenerator) -> list[tuple]:
    rows = []
    for file_no in range(12):
        series_id, start, hours = gen.stretch(200)
        tz = timezone(gen.randint(-2, 2) * HOUR)
        timestamps = [
            (start + gen.randrange(hours) * HOUR).astimezone(tz) for _ in range(hours)
        ]
        lines = [
            f"{ts},{gen.choice(['', 7, gen.load(ts), gen.load(ts)])}"
            for ts in timestamps
        ]
        lines.insert(0, "start_date,avg_value_hourly")
        rows += [
            (file_no, line_no, series_id, line) for line_no, line in enumerate(lines, 1)
        ]
    return rows + [
        (99, line_no, "rejected", line)
        for line_no, line in enumerate(MALFORMED_CSV_LINES, 1)
    ]


def _generate_predictions(gen: _DataGenerator) -> list[tuple]:
    series_ranges = SERIES | {"never measured": (utc("2025-01-01"), 30)}
    return [
        (
            series_id,
            ts,
            *gen.forecast(ts),
            gen.choice(["net", "Net"]),
            "H+24",
            ts - 9 * HOUR,
        )
        for series_id, (start, hours) in series_ranges.items()
        for ts in gen.with_holes(start, hours + 20, HOUR, 0.02, 200)
    ]


def _generate_forecast_runs(gen: _DataGenerator) -> list[tuple]:
    rows = []
    for run_no in range(200):
        series_id = gen.choice(list(SERIES))
        start = SERIES[series_id][0] + gen.randint(-2, 4) * 24 * HOUR
        issued_at = start + gen.choice([-90, 0, 150]) * timedelta(minutes=1)
        model = gen.choice(
            ["Baseline", "β blend"] + ["baseline"] * (series_id != "NORTH")
        )
        timestamps = [start + hour * HOUR for hour in range(gen.choice([48, 48, 5]))]
        rows += [
            (
                run_no,
                series_id,
                ts,
                *gen.forecast(ts),
                model,
                f"H+{len(timestamps)}",
                issued_at,
            )
            for ts in timestamps
        ]
    return gen.repeat_some(rows)


def _generate_time_ranges(gen: _DataGenerator) -> list[tuple]:
    bounds = [
        None,
        utc("2020-01-01"),
        utc("2020-06-29"),
        utc("2024-03-01 12:34:56"),
        utc("2027-01-01"),
    ]
    pairs = [(start, end) for start in bounds for end in bounds]
    return [(i, gen.choice([*SERIES, "new"]), *pair) for i, pair in enumerate(pairs)]


def write_edge_case_datasets(output_dir: Path, seed: int = 1) -> None:
    gen = _DataGenerator(seed)
    datasets = {
        schemas.HISTORY: _generate_history(gen),
        schemas.READINGS: _generate_readings(gen),
        schemas.BACKFILL_REPLIES: _generate_backfill_responses(gen),
        schemas.POLL_REPLIES: _generate_poll_responses(gen),
        schemas.CSV_LINES: _generate_csv_lines(gen),
        schemas.PREDICTIONS: _generate_predictions(gen),
        schemas.FORECAST_RUNS: _generate_forecast_runs(gen),
        schemas.BACKFILL_SPANS: _generate_time_ranges(gen),
        schemas.PERIODS: list(PERIODS),
    }
    for table_spec, rows in datasets.items():
        gen.shuffle(rows)
        write_parquet_file(output_dir, rows, table_spec)
