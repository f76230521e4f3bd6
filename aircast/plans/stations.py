"""Jobs on the stations table: geocoding, label encoding and data freshness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, greatest

from aircast.catalog import job
from aircast.columns import STATION_COL
from aircast.functions.time import utc_date
from aircast.operators import locations
from aircast.operators.prepare import label_encode
from aircast.operators.snapshots import FIRST_READING_EXPR
from aircast.operators.trends import latest_date
from aircast.sources.inputs import read_input
from aircast.sources.scratch import materialize, resolve_output_folder
from aircast.sources.tables import write_table


@job
def resolve_locations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Look up each station's coordinates, which every fetch requires, in the stored geocoding responses.

    Writes `locations`. In strict mode a station without coordinates fails the job, and nothing is written.
    """
    locations_df = read_locations(spark, data_dir)
    if strict:
        locations_df = materialize(locations_df)
        locations.require_coordinates(locations_df)
    return write_table(
        locations_df, f"{resolve_output_folder(spark, out_dir)}/locations"
    )


def read_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's geocoding outcome and coordinates without materializing them."""
    stations = read_input(spark, data_dir, "stations")
    return locations.resolve_locations(
        stations, read_input(spark, data_dir, "geocode_responses")
    )


@job
def encode_station_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode each station's city and time zone for use as features in a multi-station model."""
    return label_encode(read_input(spark, data_dir, "stations"), ["city", "time_zone"])


@job
def station_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest date per source, and how many days it lags the most up-to-date station."""
    date_sources = {
        "history_date": (
            "history_snapshots",
            utc_date(expr(f"{FIRST_READING_EXPR}.dt")),
        ),
        "air_date": ("air_readings", utc_date("dt")),
        "weather_date": ("daily_weather", col("weather_date")),
    }
    stations = read_input(spark, data_dir, "stations").select(STATION_COL)
    for output_col, (table, date_expr) in date_sources.items():
        stations = stations.join(
            latest_date(read_input(spark, data_dir, table), date_expr, output_col),
            STATION_COL,
            "left",
        )
    latest_dates = materialize(
        stations.withColumn("latest_date", greatest(*date_sources))
    )
    max_date = latest_dates.agg(F.max("latest_date")).scalar()
    return latest_dates.withColumn("days_behind", datediff(max_date, "latest_date"))
