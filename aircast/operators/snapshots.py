"""Conversions between the providers' nested payloads and flat rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, floor, get, posexplode, struct

from aircast.columns import (
    DAY_FIELDS,
    FORECAST_KEY,
    HOUR_FIELDS,
    OBSERVATION_COLUMNS,
    OBSERVATION_KEY,
    POLLUTANTS,
    REQUEST_KEY,
    STATION_COL,
    WEATHER_COLUMNS,
)
from aircast.functions.missing import nan_to_null
from aircast.functions.time import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    calendar_parts,
    floor_epoch,
)
from aircast.operators.revisions import keep_latest

FORECAST_HOURS = 72

FIRST_READING_EXPR = "get(aqi.list, 0)"
FIRST_DAY_EXPR = "get(weather.forecast.forecastday, 0).day"

# Deduplication order for a forecast hour: prefer the latest forecast, then the first element within it.
FORECAST_HOUR_ORDER = ("issued", "forecast_id", "-day_index", "-hour_index")


def drop_empty_readings(snapshots: DataFrame) -> DataFrame:
    """Drop snapshots whose first air reading is missing or has no timestamp."""
    return snapshots.filter(f"{FIRST_READING_EXPR}.dt IS NOT NULL")


def flatten_air() -> list[Column]:
    """Extract `timestamp`, `aqi` and the pollutants from a snapshot's first air reading, ignoring later ones."""
    return [
        expr(f"{FIRST_READING_EXPR}.dt AS timestamp"),
        expr(f"{FIRST_READING_EXPR}.main.aqi AS aqi"),
        *(
            expr(f"{nan_to_null(f'{FIRST_READING_EXPR}.components.{name}')} AS {name}")
            for name in POLLUTANTS
        ),
    ]


def flatten_daily_weather() -> list[Column]:
    """Extract the weather columns from a snapshot's first daily summary, without reading the hourly array."""
    return [
        expr(f"{nan_to_null(f'{FIRST_DAY_EXPR}.{field}')} AS {name}")
        for field, name in zip(DAY_FIELDS, WEATHER_COLUMNS)
    ]


def flatten_latest(
    snapshots: DataFrame, keys: Sequence[str], revision_col: str = "snapshot_id"
) -> DataFrame:
    """Flatten non-empty snapshots and keep the one with the highest `revision_col` for each key."""
    id_cols = [name for name in keys if name != "timestamp"]
    flattened = drop_empty_readings(snapshots).select(
        *id_cols, revision_col, *flatten_air(), *flatten_daily_weather()
    )
    return keep_latest(flattened, keys, [revision_col]).drop(revision_col)


def add_calendar_columns(
    df: DataFrame, id_cols: Sequence[str] = (STATION_COL,)
) -> DataFrame:
    """Add calendar columns to flat readings and select `id_cols`, followed by the 19 observation columns."""
    return df.withColumns(calendar_parts("timestamp")).select(
        *id_cols, *OBSERVATION_COLUMNS
    )


def observations(snapshots: DataFrame, revision_col: str = "snapshot_id") -> DataFrame:
    """Flatten nested history snapshots into one observation per station and timestamp."""
    return add_calendar_columns(
        flatten_latest(snapshots, OBSERVATION_KEY, revision_col)
    )


def forecast_slots(forecast_snapshots: DataFrame) -> DataFrame:
    """Return one row per forecast request and horizon, with the observation columns."""
    return add_calendar_columns(
        flatten_latest(forecast_snapshots, FORECAST_KEY), FORECAST_KEY
    )


def nest_payloads(df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Nest each flat reading and its daily summary into the providers' `aqi` and `weather` structs."""
    reading_expr = f"named_struct('dt', dt, 'main', struct(aqi), 'components', struct({', '.join(POLLUTANTS)}))"
    day_expr = f"named_struct('day', struct({', '.join(DAY_FIELDS)}))"
    return df.selectExpr(
        *id_cols,
        f"named_struct('list', array({reading_expr})) AS aqi",
        f"named_struct('forecast', named_struct('forecastday', array({day_expr}))) AS weather",
    )


def unnest_payloads(snapshots: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Flatten payloads, keeping the providers' field names. This is the inverse of `nest_payloads`."""
    flattened = snapshots.select(*id_cols, *flatten_air(), *flatten_daily_weather())
    return flattened.toDF(*id_cols, "dt", "aqi", *POLLUTANTS, *DAY_FIELDS)


def summarize_payloads(snapshots: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Return each snapshot's array sizes and check values from every nesting level, to detect lossy exports."""
    days_expr = "weather.forecast.forecastday"
    return snapshots.selectExpr(
        *id_cols,
        "coalesce(array_size(aqi.list), 0) AS air_items",
        f"coalesce(array_size({days_expr}), 0) AS weather_days",
        f"coalesce(aggregate({days_expr}, 0, (n, d) -> n + coalesce(array_size(d.hour), 0)), 0) AS weather_hours",
        f"{FIRST_READING_EXPR}.dt AS first_dt",
        "aggregate(aqi.list.components.pm2_5, double(NULL), (total, x) -> coalesce(total + x, total, x)) AS pm2_5_sum",
        f"array_max(transform({days_expr}, d -> array_max(d.hour.temp_c))) AS max_temp_c",
    )


def explode_hourly_forecast(forecasts: DataFrame) -> DataFrame:
    """Explode forecasts into one row per hourly element, with array positions `day_index` and `hour_index`."""
    passthrough_cols = [name for name in forecasts.columns if name != "weather"]
    return (
        forecasts.select(
            *passthrough_cols,
            posexplode("weather.forecast.forecastday.hour").alias("day_index", "hours"),
        )
        .select(
            *passthrough_cols,
            "day_index",
            posexplode("hours").alias("hour_index", "element"),
        )
        .selectExpr(
            *passthrough_cols,
            "day_index",
            "hour_index",
            "element.time_epoch AS timestamp",
            *(
                f"{nan_to_null(f'element.{field}')} AS {name}"
                for field, name in zip(HOUR_FIELDS, WEATHER_COLUMNS)
            ),
        )
    )


def join_hourly_forecasts(
    air_forecasts: DataFrame, weather_forecasts: DataFrame
) -> DataFrame:
    """Join hourly air forecasts to daily weather forecasts, giving one flat row per request and hour for 72 hours.

    Only requests that both providers answered are included. `hour_index` counts from the UTC midnight before the
    request. Duplicates resolve to the forecast with the highest id, then to its first element for each hour.
    """
    daily_weather = weather_forecasts.selectExpr(
        *REQUEST_KEY, "forecast_id", "weather.forecast.forecastday.day AS days"
    )
    latest_air = keep_latest(air_forecasts, REQUEST_KEY, ["air_forecast_id"])
    joined = latest_air.join(
        keep_latest(daily_weather, REQUEST_KEY, ["forecast_id"]), list(REQUEST_KEY)
    )
    exploded = joined.select(
        *REQUEST_KEY, "days", posexplode("aqi.list").alias("position", "element")
    )
    elapsed = col("element.dt") - floor_epoch("issued", SECONDS_PER_DAY)
    hourly = exploded.filter(
        elapsed.between(0, FORECAST_HOURS * SECONDS_PER_HOUR - 1)
    ).withColumns(
        {
            "hour_index": floor(elapsed / SECONDS_PER_HOUR).cast("int"),
            "aqi": struct(array("element").alias("list")),
        }
    )
    day_struct = struct(
        get("days", floor(elapsed / SECONDS_PER_DAY).cast("int")).alias("day")
    )
    snapshots = hourly.withColumn(
        "weather",
        struct(struct(array(day_struct).alias("forecastday")).alias("forecast")),
    )
    flattened = snapshots.select(
        *REQUEST_KEY, "hour_index", "position", *flatten_air(), *flatten_daily_weather()
    )
    return keep_latest(flattened, [*REQUEST_KEY, "hour_index"], ["-position"]).drop(
        "position"
    )
