"""Synthetic input tables of schema-valid edge cases. All names, response bodies and lines are fictitious.

Time series are dense around a midnight that is also a week and chunk boundary, have gaps of months, or contain a single
row. IDs are not in time order, revisions tie, values fall exactly on thresholds, and nulls and NaNs are common wherever
the schema allows them.
"""

import json
import math
import random
from datetime import date, datetime, timedelta, timezone

from aircast.columns import DAY_FIELDS, HOUR_FIELDS, POLLUTANTS
from aircast.functions.time import SECONDS_PER_DAY, SECONDS_PER_HOUR
from aircast.operators.windows import CHUNK_SECONDS

CHUNK_BOUNDARY = 1_709_000_000 // CHUNK_SECONDS * CHUNK_SECONDS
DENSE = -5
HOURLY = 0
SPARSE = 2**62
SINGLE = 3
UNLABELLED = 4
UNLISTED = 5
SILENT = 6


def epoch_to_datetime(seconds: float) -> datetime:
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(seconds=seconds)


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate shuffled rows for every input table, keyed by table name."""
    generator = _TableGenerator(seed)
    runs = generator.backfill_runs()
    return {
        "stations": generator.stations(),
        "geocode_responses": generator.geocode_responses(),
        "history_snapshots": generator.history_snapshots(),
        "backfill_runs": runs,
        "fetch_log": generator.with_copies(generator.fetch_log(runs)),
        "air_readings": generator.with_copies(generator.air_readings()),
        "daily_weather": generator.with_copies(generator.daily_weather()),
        "hourly_snapshots": generator.with_copies(generator.hourly_snapshots()),
        "store_lines": generator.store_lines(),
        "forecast_snapshots": generator.forecast_snapshots(),
        "weather_forecasts": generator.weather_forecasts(),
    }


class _TableGenerator(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.times = {
            DENSE: [
                *range(CHUNK_BOUNDARY - 40, CHUNK_BOUNDARY + 40),
                *range(
                    CHUNK_BOUNDARY + SECONDS_PER_DAY - 20,
                    CHUNK_BOUNDARY + SECONDS_PER_DAY + 20,
                ),
                *self.sample(
                    range(
                        CHUNK_BOUNDARY - SECONDS_PER_DAY,
                        CHUNK_BOUNDARY + 2 * SECONDS_PER_DAY,
                    ),
                    150,
                ),
            ],
            HOURLY: [
                CHUNK_BOUNDARY + hour * SECONDS_PER_HOUR
                for hour in range(-400, 500)
                if self.random() > 0.08
            ],
            SPARSE: [
                CHUNK_BOUNDARY
                + step * abs(step) * SECONDS_PER_DAY
                + self.randrange(SECONDS_PER_DAY)
                for step in range(-25, 25)
            ],
            SINGLE: [CHUNK_BOUNDARY],
            UNLABELLED: [
                CHUNK_BOUNDARY + hour * SECONDS_PER_HOUR for hour in range(-10, 20)
            ],
            UNLISTED: [
                CHUNK_BOUNDARY + step * 3 * SECONDS_PER_HOUR + self.randrange(2)
                for step in range(-30, 30)
            ],
        }

    def moments(self, fraction: float = 1.0) -> list[tuple[int, int]]:
        """Sample `fraction` of the (station, timestamp) pairs and add 20% duplicates."""
        sampled = [
            (station, time)
            for station, times in self.times.items()
            for time in times
            if self.random() < fraction
        ]
        return sampled + self.choices(sampled, k=len(sampled) // 5)

    def numbered(self, id_col: str, rows: list[dict]) -> list[dict]:
        self.shuffle(rows)
        return [{id_col: row_id, **row} for row_id, row in enumerate(rows, -10)]

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * 50
        return self.sample(rows, len(rows))

    def maybe(self, value, null_rate: float = 0.01):
        return None if self.random() < null_rate else value

    def numbers(self, fields, edge_case_rate: float = 0.015) -> dict:
        edge_values = [None, math.nan, -9999.0, 0.0, -0.0]
        return {
            field: (
                self.choice(edge_values)
                if self.random() < edge_case_rate
                else round(self.uniform(0, 90), 2)
            )
            for field in fields
        }

    def index(self, station: int) -> int | None:
        return (
            None
            if station == UNLABELLED
            else self.maybe(self.choice([1, 2, 3, 4, 4, 4, 5, 5, 5, 5]))
        )

    def air(self, station: int, time: int) -> dict | None:
        def make_reading(dt: int) -> dict | None:
            components = (
                self.numbers(POLLUTANTS)
                | {"so2": 7.1}
                | ({} if station == SPARSE else {"nh3": None})
            )
            main = self.maybe({"aqi": self.index(station)})
            return self.maybe(
                {
                    "dt": self.maybe(dt),
                    "main": main,
                    "components": self.maybe(components),
                }
            )

        num_readings = self.choices([0, 1, 3], [1, 30, 5])[0]
        return self.maybe(
            {
                "list": self.maybe(
                    [
                        make_reading(time + n * SECONDS_PER_HOUR)
                        for n in range(num_readings)
                    ]
                )
            }
        )

    def weather(self, time: int, hours: int = 2) -> dict | None:
        def make_hour(day_start: int) -> dict | None:
            epoch = self.maybe(day_start + self.randrange(30) * SECONDS_PER_HOUR, 0.05)
            return self.maybe(
                {"time_epoch": epoch, **self.numbers(HOUR_FIELDS, 0.1)}, 0.05
            )

        def make_day(day_start: int) -> dict | None:
            hour_entries = self.maybe(
                [make_hour(day_start) for _ in range(self.randrange(hours + 1))], 0.1
            )
            return self.maybe(
                {"day": self.maybe(self.numbers(DAY_FIELDS)), "hour": hour_entries}
            )

        days = [
            make_day((time // SECONDS_PER_DAY + n) * SECONDS_PER_DAY)
            for n in range(self.choices([0, 1, 3], [1, 40, 40])[0])
        ]
        return self.maybe({"forecast": self.maybe({"forecastday": self.maybe(days)})})

    def stations(self) -> list[dict]:
        cities = [
            "Zed",
            "zed",
            " Zed",
            "Éla",
            'A "quoted", town',
            "\U0001f30d",
            "Ａ",
            "",
            "Zed",
        ]
        time_zones = [
            "America/New_York",
            "Asia/Kathmandu",
            "Australia/Lord_Howe",
            None,
            "Europe/London",
        ]
        station_ids = [
            DENSE,
            HOURLY,
            SPARSE,
            SINGLE,
            UNLABELLED,
            SILENT,
            *range(100, 130),
        ]
        return [
            {
                "station_id": station,
                "city": self.choice(cities),
                "time_zone": self.choice(time_zones),
            }
            for station in station_ids
        ]

    def geocode_responses(self) -> list[dict]:
        valid_body = '[{"name": "Zed", "lat": -1, "lon": 2.5e1}, {"lat": "ignored"}, 7]'
        bodies = [
            valid_body,
            " [ ] ",
            None,
            "",
            valid_body[:20],
            valid_body + "]",
            '{"lat": 1, "lon": 2}',
            '[{"lat": "1", "lon": 2}]',
        ]
        bodies += [
            '[{"lon": 2}, {"lat": 1, "lon": 2}]',
            "[null]",
            "null",
            '[[{"lat": 1, "lon": 2}]]',
        ]
        rows = [
            {
                "station_id": self.randrange(100, 132),
                "requested_at": epoch_to_datetime(CHUNK_BOUNDARY + self.randrange(2)),
                "status": self.choice([200, 200, 200, 200, 429, 500, None]),
                "body": self.choice(bodies),
            }
            for _ in range(60)
        ]
        success_response = {
            "requested_at": epoch_to_datetime(0),
            "status": 200,
            "body": valid_body,
        }
        rows += [
            {"station_id": station, **success_response}
            for station in [*self.times, SILENT]
        ]
        return self.numbered("response_id", rows)

    def history_snapshots(self) -> list[dict]:
        rows = [
            {"station_id": s, "aqi": self.air(s, t), "weather": self.weather(t)}
            for s, t in self.moments()
        ]
        return self.numbered("snapshot_id", rows)

    def backfill_runs(self) -> list[dict]:
        rows = [
            {
                "station_id": station,
                "started_at": epoch_to_datetime(
                    CHUNK_BOUNDARY + SECONDS_PER_DAY + offset
                ),
                "days_back": self.choice([0, 2, 9]),
            }
            for station in [*self.times, SILENT]
            for offset in (0, 0.999, -1, 1800)
        ]
        rows.append(
            {
                "station_id": SILENT,
                "started_at": epoch_to_datetime(CHUNK_BOUNDARY),
                "days_back": None,
            }
        )
        return self.numbered("run_id", rows)

    def fetch_log(self, runs: list[dict]) -> list[dict]:
        statuses = [200] * 12 + [429, 500, None]
        rows = [
            {
                "run_id": self.choices([run["run_id"], 999], [50, 1])[0],
                "station_id": self.choices([run["station_id"], 999], [50, 1])[0],
                "slot": int(run["started_at"].timestamp())
                - self.randrange(-2, 80) * SECONDS_PER_HOUR
                + (self.random() < 0.03),
                "requested_at": epoch_to_datetime(
                    CHUNK_BOUNDARY
                    + self.randrange(-4, 4) * 900
                    + self.choice([0, -0.5, 40 * SECONDS_PER_DAY])
                ),
                "air_status": self.choice(statuses),
                "weather_status": self.choice(statuses),
                "retry_after": self.choice([None, 0, 2**31 - 1]),
            }
            for run in runs[2:]
            for _ in range(120)
        ]
        return self.numbered("attempt_id", rows)

    def air_readings(self) -> list[dict]:
        delay_weights = {
            -5: 20,
            60: 60,
            SECONDS_PER_HOUR: 20,
            SECONDS_PER_HOUR + 0.5: 1,
            20 * SECONDS_PER_DAY: 1,
        }
        rows = [
            {
                "station_id": station,
                "dt": time,
                "received_at": epoch_to_datetime(
                    time
                    + self.choices(list(delay_weights), list(delay_weights.values()))[0]
                ),
                "aqi": self.index(station),
                **self.numbers(POLLUTANTS),
            }
            for station, time in self.moments(0.97)
        ]
        return self.numbered("reading_id", rows)

    def daily_weather(self) -> list[dict]:
        station_days = sorted(
            {(station, time // SECONDS_PER_DAY) for station, time in self.moments()}
            - {(UNLISTED, CHUNK_BOUNDARY // SECONDS_PER_DAY)}
        )
        rows = [
            {
                "station_id": station,
                "weather_date": date(1970, 1, 1) + timedelta(day),
                "received_at": epoch_to_datetime(
                    (day + self.randrange(1, 3)) * SECONDS_PER_DAY
                ),
                **self.numbers(DAY_FIELDS, 0.1),
            }
            for station, day in self.choices(station_days, k=2 * len(station_days))
        ]
        return self.numbered("report_id", rows)

    def hourly_snapshots(self) -> list[dict]:
        def make_body(station: int, time: int) -> str | None:
            timestamp = self.choices(
                [time, float(time), str(time), None], [30, 1, 1, 1]
            )[0]
            weather = self.choices(
                [self.weather(time), {"error": {"code": 1}}, "unavailable"], [30, 1, 1]
            )[0]
            payload = {
                "weather": weather,
                "timestamp": timestamp,
                "aqi": self.air(station, time),
                "Timestamp": 1,
            }
            text = json.dumps(payload, indent=self.choice([None, 2])).replace(
                "NaN", '"NaN"'
            )
            return self.choices(
                [text, text[:-1], text + text, f"[{text}]", " \r\n\t", None],
                [40, 1, 1, 1, 1, 1],
            )[0]

        rows = [
            {
                "station_id": s,
                "landed_at": epoch_to_datetime(t + self.randrange(2)),
                "body": make_body(s, t),
            }
            for s, t in self.moments(0.3)
        ]
        return self.numbered("snapshot_id", rows)

    def store_lines(self) -> list[dict]:
        def make_csv_line(time: int) -> str:
            edge_values = [
                "",
                "",
                "",
                "1e3",
                "-2.5E-1",
                "1e999",
                "NaN",
                " 1",
                "1.",
                ".5",
                "+1",
                "١",
                "1d",
                "0x1",
            ]
            values = [
                (
                    self.choice(edge_values)
                    if self.random() < 0.03
                    else f"{self.uniform(-5, 90):.2f}"
                )
                for _ in range(9)
            ]
            aqi = self.choices(["4", "2.0", "", "4.5", "1000"], [20, 20, 2, 1, 1])[0]
            text = ",".join([str(time), aqi, *values])
            malformed_lines = [
                text + "\r\r",
                text + ",",
                text[:25],
                "",
                "\r",
                " ",
                "timestamp,aqi",
                "Timestamp,aqi",
            ]
            return (
                self.choice(malformed_lines)
                if self.random() < 0.1
                else text + self.choice(["", "\r"])
            )

        return self.numbered(
            "line_id",
            [{"station_id": s, "line": make_csv_line(t)} for s, t in self.moments(0.3)],
        )

    def forecast_snapshots(self) -> list[dict]:
        requests = [
            *self.moments(0.08),
            (SILENT, CHUNK_BOUNDARY),
            (DENSE, CHUNK_BOUNDARY),
            (HOURLY, CHUNK_BOUNDARY + 300 * SECONDS_PER_DAY),
        ]
        rows = [
            {
                "station_id": station,
                "issued": issued,
                "horizon": horizon,
                "aqi": self.air(station, issued + horizon * SECONDS_PER_DAY),
                "weather": self.weather(issued + horizon * SECONDS_PER_DAY),
            }
            for station, issued in requests
            for horizon in self.choices([0, 1, 2], k=5)
        ]
        return self.numbered("snapshot_id", rows)

    def weather_forecasts(self) -> list[dict]:
        rows = [
            {"station_id": s, "issued": t, "weather": self.weather(t, hours=30)}
            for s, t in self.moments(0.05)
        ]
        return self.numbered("forecast_id", rows)
