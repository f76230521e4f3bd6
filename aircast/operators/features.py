"""Feature engineering: builds the 56-column feature table from the 19 observation columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline_outer, struct

from aircast.columns import (
    CALENDAR_COLUMNS,
    CORE_POLLUTANTS,
    DERIVED_COLUMNS,
    FEATURE_COLUMNS,
    REQUEST_KEY,
    TARGET_COL,
)
from aircast.functions import indicators
from aircast.functions.indicators import ALERT_THRESHOLD
from aircast.functions.time import calendar_parts
from aircast.operators import rolling
from aircast.operators.windows import (
    WindowColumn,
    add_chunked_window_columns,
    add_window_columns,
)

HISTORY_WINDOW = 24
FORECAST_WINDOW = 3

AIR_WINDOW_INPUTS = (TARGET_COL, *CORE_POLLUTANTS)
INTERACTIONS = {
    "temp_humidity_interaction": ("temperature", "humidity"),
    "wind_pm2_5_interaction": ("wind_speed", "pm2_5"),
}


def air_window_features(window: int = HISTORY_WINDOW) -> list[WindowColumn]:
    """Return the 24 lag and rolling features that depend only on air readings, in feature table order."""
    columns = [
        *rolling.lag_features(AIR_WINDOW_INPUTS),
        *rolling.rolling_std(AIR_WINDOW_INPUTS, window),
        *rolling.rolling_min([TARGET_COL], window),
        *rolling.rolling_max([TARGET_COL], window),
        *rolling.rolling_mean(CORE_POLLUTANTS, window),
        *rolling.change_rates(CORE_POLLUTANTS),
        *rolling.rolling_sum(CORE_POLLUTANTS, window),
    ]
    return sorted(columns, key=lambda column: DERIVED_COLUMNS.index(column.name))


AIR_WINDOW_COLUMNS = tuple(column.name for column in air_window_features())


def history_features(
    observations: DataFrame,
    window: int = HISTORY_WINDOW,
    alert_threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Build the feature table from each station's observations. Calendar columns are optional in the input.

    Window frames are row-based, so they span missing hours.
    """
    return _add_row_features(
        add_chunked_window_columns(
            observations.drop(*CALENDAR_COLUMNS), _all_window_features(window)
        ),
        alert_threshold,
    )


def request_features(
    slots: DataFrame,
    window: int = FORECAST_WINDOW,
    alert_threshold: float = ALERT_THRESHOLD,
    order: str = "horizon",
) -> DataFrame:
    """Compute the same features as `history_features` per forecast request, by default over its three daily slots."""
    windowed = add_window_columns(
        slots.drop(*CALENDAR_COLUMNS), _all_window_features(window), REQUEST_KEY, order
    )
    return _add_row_features(windowed, alert_threshold)


def add_calendar_labels(observations: DataFrame) -> DataFrame:
    """Add `season`, `is_weekend` and `time_of_day`."""
    return observations.withColumns(
        {
            "season": indicators.season("month"),
            "is_weekend": indicators.is_weekend("weekday"),
            "time_of_day": indicators.time_of_day("hour"),
        }
    )


def _all_window_features(window: int) -> list[WindowColumn]:
    return [
        *air_window_features(window),
        *rolling.change_rates(["temperature", "humidity", "wind_speed"]),
        *rolling.rolling_sum(["precipitation"], window),
    ]


def _add_row_features(windowed: DataFrame, alert_threshold: float) -> DataFrame:
    """Add the row-level features. They are computed last to keep them out of the shuffle."""
    id_columns = [name for name in windowed.columns if name not in FEATURE_COLUMNS]
    features = add_calendar_labels(
        windowed.withColumns(calendar_parts("timestamp"))
    ).withColumns(
        {
            **indicators.interaction_features(INTERACTIONS),
            "high_pollution_alert": indicators.high_pollution_alert(
                TARGET_COL, alert_threshold
            ),
            "rain_alert": indicators.rain_alert("precipitation"),
            **indicators.squares(["temperature", "humidity"]),
        }
    )
    # Planning takes exponential time when Spark pushes a filter such as `dropna` below dozens of computed columns.
    # A single-row generator blocks that predicate pushdown, while station filters can still be pushed down.
    derived = inline_outer(array(struct(*CALENDAR_COLUMNS, *DERIVED_COLUMNS)))
    passthrough_columns = [
        name
        for name in features.columns
        if name not in (*CALENDAR_COLUMNS, *DERIVED_COLUMNS)
    ]
    return features.select(*passthrough_columns, derived).select(
        *id_columns, *FEATURE_COLUMNS
    )
