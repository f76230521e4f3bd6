"""Models that use only historical data: daily forecasts, recursive hourly forecasts and a monthly retraining backtest.

The five candidate models estimate an hour's AQI from that same hour's pollutants, whereas these models forecast.
"""

import datetime
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_size,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    element_at,
    isnotnull,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    unix_date,
)

from aircast.columns import OBSERVATION_KEY, PREDICTION_COL, STATION_COL, TARGET_COL
from aircast.functions.time import SECONDS_PER_HOUR, utc_date
from aircast.ml.base import INPUTS_COL, LABEL_COL
from aircast.ml.ridge import (
    Ridge,
    compute_group_factors,
    linear_prediction_expr,
    merge_factors,
    deserialize_factor,
)
from aircast.operators.features import HISTORY_WINDOW
from aircast.operators.metrics import regression_metrics
from aircast.operators.trends import daily_mean
from aircast.operators.windows import WindowColumn, add_chunked_window_columns
from aircast.sources.inputs import create_small_dataframe
from aircast.sources.scratch import materialize

# The origin day is compared with its station's trailing means over these windows, and over its full history.
ROLLING_WINDOW_DAYS = (2, 3, 7, 28)


def forecast_days_ahead(
    observations: DataFrame,
    days: int = 3,
    train_fraction: float = 0.8,
    ridge: Ridge = Ridge(),
) -> DataFrame:
    """Forecast each station's daily mean AQI 1 to `days` days ahead, and return it with the actual values.

    One ridge model per horizon is trained on the earliest `train_fraction` of station-days, and forecasts are returned
    for origin dates on or after that cutoff. Each model predicts the change from the origin day, using that day's
    deviation from the station's trailing means and any transition into or out of a weekend. A horizon without
    training data predicts no change.
    """
    daily_df = materialize(
        daily_mean(observations.filter(isnotnull(TARGET_COL)), utc_date("timestamp"))
    )
    cutoff = lit(_find_cutoff_date(daily_df, train_fraction)).cast("date")

    # Each station has one row per date, so the date range bounds the size of its window partition.
    station_window = Window.partitionBy(STATION_COL).orderBy(unix_date("date"))
    frame_starts = [
        *(1 - window_days for window_days in ROLLING_WINDOW_DAYS),
        Window.unboundedPreceding,
    ]
    deviations = [
        avg(TARGET_COL).over(station_window.rangeBetween(start, 0)) - col(TARGET_COL)
        for start in frame_starts
    ]
    future_values = [
        F.max(TARGET_COL).over(station_window.rangeBetween(horizon, horizon))
        for horizon in range(1, days + 1)
    ]
    examples = (
        daily_df.withColumns(
            {"pulls": array(*deviations), "futures": array(*future_values)}
        )
        .select("*", posexplode("futures").alias("position", "actual_aqi"))
        .filter(isnotnull("actual_aqi"))
        .selectExpr(
            STATION_COL,
            "date AS origin_date",
            "position + 1 AS days_ahead",
            "date_add(date, position + 1) AS target_date",
            "aqi AS origin_aqi",
            "actual_aqi",
            f"array_append(pulls, double(weekday(target_date) >= 5) - double(weekday(date) >= 5)) AS {INPUTS_COL}",
            f"actual_aqi - aqi AS {LABEL_COL}",
        )
    )
    horizon_models_df = ridge.fit_groups(
        examples.filter(col("target_date") <= cutoff), "days_ahead"
    )
    predicted_change = coalesce(linear_prediction_expr(len(deviations) + 1), lit(0.0))
    return (
        examples.filter(col("origin_date") >= cutoff)
        .join(broadcast(horizon_models_df), "days_ahead", "left")
        .withColumn(PREDICTION_COL, col("origin_aqi") + predicted_change)
        .select(
            STATION_COL,
            "origin_date",
            "days_ahead",
            "origin_aqi",
            "actual_aqi",
            PREDICTION_COL,
        )
    )


def _find_cutoff_date(daily_df: DataFrame, fraction: float) -> datetime.date | None:
    """Return the earliest date by which `fraction` of the rows have occurred. Collects one count per calendar date."""
    counts = sorted(daily_df.groupBy("date").count().collect())
    running_totals = list(accumulate(count for _, count in counts))
    return next(
        (
            date
            for (date, _), total in zip(counts, running_totals)
            if total / running_totals[-1] >= fraction
        ),
        None,
    )


def forecast_recursively(
    observations: DataFrame,
    steps: int = 72,
    window: int = HISTORY_WINDOW,
    ridge: Ridge = Ridge(),
) -> DataFrame:
    """Forecast each station's AQI for `steps` hours, using each prediction as input to the next step.

    A single ridge model for all stations predicts each value from the previous value and the mean of the previous
    `window` values. Stations with fewer than `window` values are omitted.
    """
    over_clause = f"OVER ({{series}} ROWS BETWEEN {window} PRECEDING AND 1 PRECEDING)"
    columns = [
        WindowColumn("previous", "double(lag(aqi) OVER ({series}))", before=1),
        WindowColumn(
            "recent_mean",
            f"if(count(*) {over_clause} = {window}, avg(aqi) {over_clause}, NULL)",
            before=window,
        ),
        WindowColumn(
            "at_end", f"(lead(aqi, {window}) OVER ({{series}}) IS NULL)", after=window
        ),
    ]
    series_df = materialize(
        add_chunked_window_columns(
            observations.select(*OBSERVATION_KEY, TARGET_COL).dropna(), columns
        )
    )
    examples = series_df.dropna().selectExpr(
        f"array(previous, recent_mean) AS {INPUTS_COL}", f"double(aqi) AS {LABEL_COL}"
    )
    if examples.isEmpty():
        schema = (
            f"{STATION_COL} BIGINT, step INT, timestamp BIGINT, {PREDICTION_COL} DOUBLE"
        )
        return create_small_dataframe(series_df.sparkSession, [], schema)
    model = ridge.fit(examples)
    lag_weight, mean_weight = model.weights.tolist()

    def append_prediction(values, _):
        recent_mean = (
            aggregate(
                F.slice(values, -window, window), lit(0.0), lambda acc, x: acc + x
            )
            / window
        )
        return array_append(
            values,
            model.intercept
            + lag_weight * element_at(values, -1)
            + mean_weight * recent_mean,
        )

    tail = sort_array(collect_list(struct("timestamp", TARGET_COL)))
    tails_df = (
        series_df.filter("at_end")
        .groupBy(STATION_COL)
        .agg(F.max("timestamp").alias("last_seen"), tail.alias("tail"))
        .filter(array_size("tail") == window)
    )
    extended_series = aggregate(
        sequence(lit(1), lit(steps)),
        col("tail.aqi").cast("array<double>"),
        append_prediction,
    )
    return tails_df.select(
        STATION_COL,
        "last_seen",
        posexplode(F.slice(extended_series, window + 1, steps)),
    ).selectExpr(
        STATION_COL,
        "pos + 1 AS step",
        f"last_seen + step * {SECONDS_PER_HOUR}L AS timestamp",
        f"col AS {PREDICTION_COL}",
    )


def backtest_by_month(
    observations: DataFrame, features: Sequence[str], ridge: Ridge = Ridge()
) -> DataFrame:
    """Evaluate each month's complete rows with a ridge model fitted on all earlier months.

    The data is scanned twice regardless of the number of months: once to reduce each month to a QR factor, from which
    all models are solved, and once to score. The driver holds only one factor and one model per calendar month.
    """
    examples = materialize(
        observations.dropna(subset=[TARGET_COL, *features]).selectExpr(
            "bigint(year * 12 + month - 1) AS month_number",
            f"array({', '.join(features)}) AS {INPUTS_COL}",
            f"double(aqi) AS {LABEL_COL}",
        )
    )
    monthly_factors = sorted(compute_group_factors(examples, "month_number").collect())
    cumulative_factors = accumulate(
        (deserialize_factor(month.factor) for month in monthly_factors),
        lambda *pair: merge_factors(pair),
    )
    model_rows = []
    for month, train_factor in zip(monthly_factors[1:], cumulative_factors):
        model = ridge.solve(train_factor)
        # The factor's top-left entry is the norm of the intercept column of ones: the square root of the row count.
        model_rows.append(
            (
                month.month_number,
                round(train_factor[0, 0] ** 2),
                model.intercept,
                model.weights.tolist(),
            )
        )
    models_df = create_small_dataframe(
        examples.sparkSession,
        model_rows,
        "month_number BIGINT, train_rows BIGINT, intercept DOUBLE, weights ARRAY<DOUBLE>",
    )
    scored_df = examples.join(broadcast(models_df), "month_number").withColumn(
        PREDICTION_COL, linear_prediction_expr(len(features))
    )
    return regression_metrics(
        scored_df, ["month_number", "train_rows"], target=LABEL_COL
    ).selectExpr(
        "int(month_number DIV 12) AS year",
        "int(month_number % 12 + 1) AS month",
        "train_rows",
        "row_count AS test_rows",
        "rmse",
        "mae",
        "r2",
    )
