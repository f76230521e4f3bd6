"""Spark DDL schemas for the provider payloads and the input tables."""

from collections.abc import Iterable

from pyspark.sql.types import StructType

from aircast.columns import (
    DAY_FIELDS,
    HOUR_FIELDS,
    HOURLY_MEASUREMENTS,
    HOURLY_POLLUTANTS,
    POLLUTANTS,
)


def to_struct_type(schema: StructType | str) -> StructType:
    """Return `schema` as a StructType. Like Spark's readers, this accepts a StructType or a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _fields(names: Iterable[str], data_type: str = "DOUBLE") -> str:
    return ", ".join(f"{name} {data_type}" for name in names)


AIR_SCHEMA = f"STRUCT<list ARRAY<STRUCT<dt BIGINT, main STRUCT<aqi INT>, components STRUCT<{_fields(POLLUTANTS)}>>>>"
WEATHER_SCHEMA = f"""STRUCT<forecast STRUCT<forecastday ARRAY<STRUCT<
    day STRUCT<{_fields(DAY_FIELDS)}>,
    hour ARRAY<STRUCT<time_epoch BIGINT, {_fields(HOUR_FIELDS)}>>>>>>"""
PAYLOADS_SCHEMA = f"aqi {AIR_SCHEMA}, weather {WEATHER_SCHEMA}"

HISTORY_SNAPSHOT_SCHEMA = f"snapshot_id BIGINT, station_id BIGINT, {PAYLOADS_SCHEMA}"
BACKFILL_SNAPSHOT_SCHEMA = (
    f"run_id BIGINT, slot BIGINT, station_id BIGINT, {PAYLOADS_SCHEMA}"
)
HOURLY_ROW_SCHEMA = (
    f"station_id BIGINT, timestamp BIGINT, aqi INT, {_fields(HOURLY_MEASUREMENTS)}"
)

# Response bodies are untrusted, so leaf fields are parsed as VARIANT, which distinguishes 4, 4.0 and "4".
GEOCODE_BODY_SCHEMA = "ARRAY<STRUCT<lat VARIANT, lon VARIANT>>"
HOURLY_BODY_SCHEMA = f"""STRUCT<
    timestamp VARIANT,
    aqi STRUCT<list ARRAY<STRUCT<
        main STRUCT<aqi VARIANT>,
        components STRUCT<{_fields(HOURLY_POLLUTANTS, "VARIANT")}>>>>,
    weather STRUCT<forecast STRUCT<forecastday ARRAY<STRUCT<day STRUCT<{_fields(DAY_FIELDS, "VARIANT")}>>>>>>"""

INPUT_SCHEMAS = {
    "stations": "station_id BIGINT, city STRING, time_zone STRING",
    "geocode_responses": "response_id BIGINT, station_id BIGINT, requested_at TIMESTAMP, status INT, body STRING",
    "history_snapshots": HISTORY_SNAPSHOT_SCHEMA,
    "backfill_runs": "run_id BIGINT, station_id BIGINT, started_at TIMESTAMP, days_back INT",
    "fetch_log": (
        "attempt_id BIGINT, run_id BIGINT, station_id BIGINT, slot BIGINT, requested_at TIMESTAMP, "
        "air_status INT, weather_status INT, retry_after INT"
    ),
    "air_readings": (
        f"reading_id BIGINT, station_id BIGINT, dt BIGINT, received_at TIMESTAMP, aqi INT, {_fields(POLLUTANTS)}"
    ),
    "daily_weather": (
        f"report_id BIGINT, station_id BIGINT, weather_date DATE, received_at TIMESTAMP, {_fields(DAY_FIELDS)}"
    ),
    "hourly_snapshots": "snapshot_id BIGINT, station_id BIGINT, landed_at TIMESTAMP, body STRING",
    "store_lines": "line_id BIGINT, station_id BIGINT, line STRING",
    "forecast_snapshots": f"snapshot_id BIGINT, station_id BIGINT, issued BIGINT, horizon INT, {PAYLOADS_SCHEMA}",
    "air_forecasts": f"air_forecast_id BIGINT, station_id BIGINT, issued BIGINT, aqi {AIR_SCHEMA}",
    "weather_forecasts": f"forecast_id BIGINT, station_id BIGINT, issued BIGINT, weather {WEATHER_SCHEMA}",
}
