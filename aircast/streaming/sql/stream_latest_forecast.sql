-- uses: forecast_hours
SELECT station_id, "timestamp", issued, forecast_id, temperature, humidity, wind_speed, precipitation
FROM forecast_hours
WHERE "timestamp" IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY station_id, "timestamp" ORDER BY issued DESC, forecast_id DESC, day_index, hour_index) = 1
