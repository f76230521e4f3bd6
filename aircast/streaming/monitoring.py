"""Streaming jobs for on-call monitoring of pollution incidents and the health of the two providers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    sequence,
    unix_seconds,
)

from aircast.catalog import job
from aircast.columns import READING_KEY, STATION_COL, TARGET_COL
from aircast.functions.time import SECONDS_PER_HOUR, floor_epoch
from aircast.operators.fetches import triage_responses
from aircast.operators.spells import sessionize_chunks, merge_partial_sessions
from aircast.sources.inputs import stream_input
from aircast.sources.scratch import resolve_output_folder, staged
from aircast.sources.stores import (
    PERIOD_SECONDS,
    AppendStore,
    KeyedStore,
    filter_by_stations,
    epoch_to_period,
)
from aircast.streaming.runner import run_stream

INCIDENT_GAP = 3 * SECONDS_PER_HOUR
HEALTH_SLIDE = SECONDS_PER_HOUR // 4

_INCIDENT_SCHEMA = (
    "station_id BIGINT, first_dt BIGINT, last_dt BIGINT, alerts BIGINT, peak_aqi INT"
)
_INCIDENT_AGGREGATIONS = {"alerts": "sum", "peak_aqi": "max"}
_ATTEMPTS_SCHEMA = (
    "attempt_id BIGINT, quarter BIGINT, outcome STRING, delay_seconds INT"
)
_HEALTH_COUNT_COLUMNS = (
    "attempts",
    "ok_count",
    "retry_count",
    "failed_count",
    "wait_seconds",
)


@job
def stream_alert_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
    threshold: int = 3,
    max_gap: int = INCIDENT_GAP,
) -> DataFrame:
    """Group messages with AQI above the threshold into one incident per station and spell, in `live_alerts/incidents`.

    Alerts at most `max_gap` seconds apart belong together, so a late one may join two incidents. For the stations and
    weeks that a batch touches, the pieces are cut again, and the incidents that those can reach are stitched anew.
    """
    folder = f"{resolve_output_folder(spark, out_dir)}/live_alerts"
    alert_store = AppendStore(
        spark,
        f"{folder}/alerts",
        "dt",
        "reading_id BIGINT, station_id BIGINT, dt BIGINT, aqi INT",
    )
    partial_store = KeyedStore(
        spark, f"{folder}/pieces", "first_dt", [STATION_COL, "first_dt"]
    )
    incident_store = KeyedStore(
        spark, f"{folder}/incidents", "last_dt", [STATION_COL, "last_dt"]
    )
    partial_store.create(
        f"{_INCIDENT_SCHEMA}, opens_chunk BOOLEAN, closes_chunk BOOLEAN"
    )
    incident_store.create(_INCIDENT_SCHEMA)

    def process_batch(batch_df: DataFrame) -> None:
        periods = alert_store.append_new(batch_df.distinct(), "reading_id")
        if periods:
            with staged(batch_df.select(STATION_COL).distinct()) as stations:
                partial_incidents = _build_partial_incidents(
                    filter_by_stations(stations, alert_store.read(periods)), max_gap
                )
                partial_store.revise(
                    filter_by_stations(stations, partial_store.read(periods)),
                    partial_incidents,
                )
                min_end_period = (
                    min(periods) * PERIOD_SECONDS - max_gap
                ) // PERIOD_SECONDS
                _rebuild_incidents(
                    stations, partial_store, incident_store, min_end_period, max_gap
                )

    alert_stream = stream_input(
        spark, data_dir, "air_readings", files_per_batch
    ).filter(col(TARGET_COL) > threshold)
    run_stream(
        alert_stream.select("reading_id", *READING_KEY, TARGET_COL),
        process_batch,
        folder,
        every,
    )
    return incident_store.read()


def _build_partial_incidents(alerts: DataFrame, max_gap: int) -> DataFrame:
    """Sessionize alerts within each week, after aggregating all revisions to one row per station and second."""
    alerts_per_second = alerts.groupBy(*READING_KEY).agg(
        count("*").alias("alerts"), F.max(TARGET_COL).alias("peak_aqi")
    )
    return sessionize_chunks(
        alerts_per_second, lit(True), max_gap, _INCIDENT_AGGREGATIONS, PERIOD_SECONDS
    )


def _rebuild_incidents(
    stations: DataFrame,
    partial_store: KeyedStore,
    incident_store: KeyedStore,
    min_end_period: int,
    max_gap: int,
) -> None:
    """Rebuild the stations' incidents that end in or after `min_end_period` from all of their partial incidents."""
    affected_incidents = filter_by_stations(
        stations,
        incident_store.read(
            {period for period in incident_store.periods() if period >= min_end_period}
        ),
    )
    start_period = affected_incidents.agg(
        least(F.min(epoch_to_period("first_dt")), lit(min_end_period))
    ).first()[0]
    partial_incidents = filter_by_stations(
        stations,
        partial_store.read(
            {period for period in partial_store.periods() if period >= start_period}
        ),
    )
    incident_store.revise(
        affected_incidents,
        merge_partial_sessions(
            partial_incidents, max_gap, _INCIDENT_AGGREGATIONS
        ).filter(epoch_to_period("last_dt") >= min_end_period),
    )


@job
def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Aggregate fetch attempts, throttling, failures and wait time over one-hour windows that slide every 15 minutes.

    Attempts are deduplicated and pre-aggregated into 15-minute buckets, and each row of `live_health/windows` sums
    four buckets. A batch reads only the weeks around its attempts, and writes only the buckets and windows that change.
    """
    folder = f"{resolve_output_folder(spark, out_dir)}/live_health"
    attempt_store = AppendStore(
        spark, f"{folder}/attempts", "quarter", _ATTEMPTS_SCHEMA
    )
    quarter_hour_store = KeyedStore(spark, f"{folder}/quarters", "quarter", ["quarter"])
    window_store = KeyedStore(
        spark, f"{folder}/windows", "window_start", ["window_start"]
    )
    for store in (quarter_hour_store, window_store):
        store.create(
            ", ".join(
                f"{name} BIGINT" for name in (*store.keys, *_HEALTH_COUNT_COLUMNS)
            )
        )

    def process_batch(batch_df: DataFrame) -> None:
        periods = attempt_store.append_new(batch_df.distinct(), "attempt_id")
        quarter_hour_store.merge(_aggregate_quarter_hours(attempt_store.read(periods)))
        # The last windows of a week overlap the following week.
        affected_periods = periods | {period - 1 for period in periods}
        window_totals = _aggregate_sliding_hours(
            quarter_hour_store.read(
                affected_periods | {period + 1 for period in periods}
            )
        )
        window_store.merge(
            window_totals.filter(epoch_to_period("window_start").isin(affected_periods))
        )

    attempt_stream = triage_responses(
        stream_input(spark, data_dir, "fetch_log", files_per_batch)
    )
    quarter_hour = floor_epoch(unix_seconds("requested_at"), HEALTH_SLIDE).alias(
        "quarter"
    )
    run_stream(
        attempt_stream.select("attempt_id", quarter_hour, "outcome", "delay_seconds"),
        process_batch,
        folder,
        every,
    )
    return window_store.read()


def _aggregate_quarter_hours(attempts: DataFrame) -> DataFrame:
    return attempts.groupBy("quarter").agg(
        count("*").alias("attempts"),
        *(
            count_if(col("outcome") == outcome).alias(f"{outcome}_count")
            for outcome in ("ok", "retry", "failed")
        ),
        coalesce(F.sum("delay_seconds"), lit(0)).alias("wait_seconds"),
    )


def _aggregate_sliding_hours(quarter_hour_totals: DataFrame) -> DataFrame:
    window_starts = sequence(
        col("quarter") - (SECONDS_PER_HOUR - HEALTH_SLIDE),
        col("quarter"),
        lit(HEALTH_SLIDE),
    )
    exploded_df = quarter_hour_totals.withColumn("window_start", explode(window_starts))
    return exploded_df.groupBy("window_start").agg(
        *(F.sum(name).alias(name) for name in _HEALTH_COUNT_COLUMNS)
    )
