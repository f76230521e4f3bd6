"""Row-level features: categorical labels, binary indicators and interaction terms."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, isnan, when

from aircast.functions.time import as_column

# Assumes a 0-500 AQI scale. On a 1-5 scale the alert never fires, so pass a threshold of 3 instead.
ALERT_THRESHOLD = 150


def season(month: Column | str) -> Column:
    """Map a month to its Northern Hemisphere meteorological season. Null and invalid months map to fall."""
    month = as_column(month)
    return (
        when(month.isin(12, 1, 2), "winter")
        .when(month.isin(3, 4, 5), "spring")
        .when(month.isin(6, 7, 8), "summer")
        .otherwise("fall")
    )


def time_of_day(hour: Column | str) -> Column:
    """Bucket an hour into morning, afternoon, evening or night. Null and invalid hours map to night."""
    hour = as_column(hour)
    return (
        when(hour.between(6, 11), "morning")
        .when(hour.between(12, 17), "afternoon")
        .when(hour.between(18, 23), "evening")
        .otherwise("night")
    )


def is_weekend(weekday: Column | str) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0. Weekdays are numbered from Monday = 0."""
    return _to_indicator(as_column(weekday) >= 5)


def high_pollution_alert(
    aqi: Column | str, threshold: float = ALERT_THRESHOLD
) -> Column:
    """Return 1 if the AQI exceeds the threshold, or 0 if it does not or is missing."""
    return _to_indicator(_exceeds(aqi, threshold))


def rain_alert(precipitation: Column | str) -> Column:
    """Return 1 if precipitation is positive, or 0 if it is not or is missing."""
    return _to_indicator(_exceeds(precipitation, 0))


def interaction_features(pairs: Mapping[str, tuple[str, str]]) -> dict[str, Column]:
    """Return the product of each column pair, keyed by feature name."""
    return {name: col(left) * col(right) for name, (left, right) in pairs.items()}


def squares(columns: Iterable[str]) -> dict[str, Column]:
    """Return a `<column>_squared` feature for each column."""
    return interaction_features({f"{name}_squared": (name, name) for name in columns})


def _exceeds(value: Column | str, threshold: float) -> Column:
    # Spark treats NaN as greater than any other number, so exclude it explicitly.
    return (as_column(value) > threshold) & ~isnan(value)


def _to_indicator(condition: Column) -> Column:
    return when(condition, 1).otherwise(0)
