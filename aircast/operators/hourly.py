"""Parsing and validation of the two hourly sources: landed JSON snapshots and lines from legacy CSV stores."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    isnotnull,
    regexp_replace,
    split,
    when,
)

from aircast.columns import (
    DAY_FIELDS,
    HOURLY_COLUMNS,
    HOURLY_MEASUREMENTS,
    HOURLY_POLLUTANTS,
    OBSERVATION_KEY,
    STATION_COL,
    TARGET_COL,
    WEATHER_COLUMNS,
)
from aircast.errors import InvalidDataError
from aircast.functions.missing import any_null
from aircast.functions.strict_json import json_integer, json_number, parse_json_column
from aircast.operators.revisions import keep_latest
from aircast.sources.schemas import HOURLY_BODY_SCHEMA

SNAPSHOT_ORDER = ("landed_at", "snapshot_id")

# CSV line format: epoch seconds, an optional integer AQI that may end in ".0", and nine optional decimal numbers.
_DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
_STORE_LINE_PATTERN = (
    rf"\A[0-9]{{1,10}},([0-9]{{1,3}}(\.0)?)?(,({_DECIMAL_PATTERN})?){{9}}\z"
)


def parse_hourly_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return one row per snapshot id with its eleven hourly values, or a `reason` and the raw `body` if invalid.

    Bodies are parsed before deduplication, so valid bodies are never shuffled.
    """
    reading_expr = "get(parsed.aqi.list, 0)"
    day_expr = "get(parsed.weather.forecast.forecastday, 0).day"
    parsed = parse_json_column(
        snapshots, "body", HOURLY_BODY_SCHEMA, "parsed"
    ).selectExpr(
        "*",
        f"{json_integer('parsed.timestamp')} AS timestamp",
        f"{json_integer(f'{reading_expr}.main.aqi', 'INT')} AS aqi",
        *(
            f"{json_number(f'{reading_expr}.components.{name}')} AS {name}"
            for name in HOURLY_POLLUTANTS
        ),
        *(
            f"{json_number(f'{day_expr}.{field}')} AS {name}"
            for field, name in zip(DAY_FIELDS, WEATHER_COLUMNS)
        ),
    )
    reason_expr = rf"""CASE
        WHEN parsed IS NULL THEN if(body RLIKE r'[^ \t\r\n]', 'malformed', 'empty')
        WHEN timestamp IS NULL THEN 'no_timestamp'
        WHEN coalesce(array_size(parsed.aqi.list), 0) = 0 THEN 'no_reading'
        WHEN {any_null(TARGET_COL, *HOURLY_POLLUTANTS)} THEN 'incomplete_air'
        WHEN {any_null(*WEATHER_COLUMNS)} THEN 'incomplete_weather' END"""
    return (
        parsed.withColumn("reason", expr(reason_expr))
        .withColumn("body", when(isnotnull("reason"), col("body")))
        .select(
            "snapshot_id", STATION_COL, "landed_at", *HOURLY_COLUMNS, "reason", "body"
        )
        .distinct()
    )


def filter_valid_snapshots(parsed: DataFrame) -> DataFrame:
    """Return the valid rows from `parse_hourly_snapshots`."""
    return parsed.filter("reason IS NULL").drop("reason", "body")


def filter_invalid_snapshots(parsed: DataFrame) -> DataFrame:
    """Return the invalid rows from `parse_hourly_snapshots`, with their rejection reason and raw body."""
    return parsed.filter("reason IS NOT NULL").drop(*HOURLY_COLUMNS)


def require_valid(parsed: DataFrame) -> None:
    """Raise `InvalidDataError` if any row from `parse_hourly_snapshots` is invalid."""
    invalid_row = filter_invalid_snapshots(parsed).drop("body").first()
    if invalid_row:
        raise InvalidDataError(
            f"Snapshot {invalid_row.snapshot_id} of station {invalid_row.station_id}: {invalid_row.reason}."
        )


def deduplicate_snapshots(valid_snapshots: DataFrame) -> DataFrame:
    """Keep the most recently landed row per station and timestamp, breaking ties by highest snapshot id."""
    return keep_latest(valid_snapshots, OBSERVATION_KEY, SNAPSHOT_ORDER).select(
        STATION_COL, *HOURLY_COLUMNS
    )


def parse_store_lines(lines: DataFrame) -> DataFrame:
    """Add each line's `status` ('blank', 'header', 'ok' or 'malformed') and, if it is 'ok', its eleven values."""
    text = regexp_replace("line", r"\r\z", "")
    split_lines = lines.withColumn("text", text).withColumn(
        # A single-element explode blocks predicate pushdown, which would re-evaluate the regex in every later filter.
        "fields",
        explode(
            array(when(col("text").rlike(_STORE_LINE_PATTERN), split("text", ",")))
        ),
    )
    parsed = split_lines.selectExpr(
        *lines.columns,
        "text",
        "try_cast(fields[0] AS BIGINT) AS timestamp",
        "int(try_cast(fields[1] AS DOUBLE)) AS aqi",
        *(
            f"try_cast(fields[{index}] AS DOUBLE) AS {name}"
            for index, name in enumerate(HOURLY_MEASUREMENTS, 2)
        ),
    )
    max_abs_expr = (
        f"greatest({', '.join(f'abs({name})' for name in HOURLY_MEASUREMENTS)})"
    )
    status_expr = f"""CASE WHEN text = '' THEN 'blank'
                      WHEN startswith(text, 'timestamp,') THEN 'header'
                      WHEN timestamp IS NULL OR {max_abs_expr} = double('Infinity') THEN 'malformed'
                      ELSE 'ok' END"""
    return parsed.withColumn("status", expr(status_expr)).selectExpr(
        *lines.columns,
        "status",
        *(f"if(status = 'ok', {name}, NULL) AS {name}" for name in HOURLY_COLUMNS),
    )


def filter_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the valid data rows from `parse_store_lines`."""
    return parsed.filter("status = 'ok'").select(
        "line_id", STATION_COL, *HOURLY_COLUMNS
    )


def deduplicate_lines(valid_lines: DataFrame) -> DataFrame:
    """Keep the last line in the CSV store (highest `line_id`) per station and timestamp."""
    return keep_latest(valid_lines, OBSERVATION_KEY, ["line_id"]).drop("line_id")
