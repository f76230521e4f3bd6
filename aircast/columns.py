"""Column names shared across the library's tables, in schema order."""

STATION_COL = "station_id"
TARGET_COL = "aqi"
PREDICTION_COL = "predicted_aqi"

OBSERVATION_KEY = (STATION_COL, "timestamp")
READING_KEY = (STATION_COL, "dt")
REQUEST_KEY = (STATION_COL, "issued")
FORECAST_KEY = (*REQUEST_KEY, "horizon")

# All pollutants from the air-quality API, the four with lag and rolling features, and the five in the hourly store.
POLLUTANTS = ("co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3")
CORE_POLLUTANTS = ("co", "no2", "pm2_5", "pm10")
HOURLY_POLLUTANTS = ("co", "no2", "o3", "pm2_5", "pm10")

# Weather columns and their source fields in the weather API's daily summary and hourly records.
WEATHER_COLUMNS = ("temperature", "humidity", "wind_speed", "precipitation")
DAY_FIELDS = ("avgtemp_c", "avghumidity", "maxwind_kph", "totalprecip_mm")
HOUR_FIELDS = ("temp_c", "humidity", "wind_kph", "precip_mm")

MEASUREMENTS = (*POLLUTANTS, *WEATHER_COLUMNS)
HOURLY_MEASUREMENTS = (*HOURLY_POLLUTANTS, *WEATHER_COLUMNS)
HOURLY_COLUMNS = ("timestamp", TARGET_COL, *HOURLY_MEASUREMENTS)

CALENDAR_COLUMNS = ("year", "month", "day", "hour", "weekday")
OBSERVATION_COLUMNS = ("timestamp", *CALENDAR_COLUMNS, TARGET_COL, *MEASUREMENTS)

# The 37 derived columns that the feature table adds to the 19 observation columns.
DERIVED_COLUMNS = (
    "season",
    "is_weekend",
    "time_of_day",
    *(f"{name}_lag_1" for name in (TARGET_COL, *CORE_POLLUTANTS)),
    "aqi_rolling_std",
    "aqi_rolling_min",
    "aqi_rolling_max",
    *(
        f"{name}_rolling_{statistic}"
        for name in CORE_POLLUTANTS
        for statistic in ("avg", "std")
    ),
    *(
        f"{name}_change_rate"
        for name in (*CORE_POLLUTANTS, "temperature", "humidity", "wind_speed")
    ),
    "temp_humidity_interaction",
    "wind_pm2_5_interaction",
    *(f"cumulative_{name}" for name in ("precipitation", *CORE_POLLUTANTS)),
    "high_pollution_alert",
    "rain_alert",
    "temperature_squared",
    "humidity_squared",
)
FEATURE_COLUMNS = (*OBSERVATION_COLUMNS, *DERIVED_COLUMNS)
