-- uses: forecast_slots, current_readings
WITH warmed AS (
    SELECT f.station_id, issued, dt, r.aqi, r.co, r.no2, r.pm2_5, r.pm10
    FROM forecast_slots f JOIN current_readings r ON r.station_id = f.station_id AND dt < issued
    WHERE horizon = 0
    QUALIFY row_number() OVER (PARTITION BY f.station_id, issued ORDER BY dt DESC) <= 23
    UNION ALL
    SELECT station_id, issued, issued, aqi, co, no2, pm2_5, pm10 FROM forecast_slots WHERE horizon = 0
)
SELECT
    station_id, issued, (row_number() OVER series - 1)::INT AS past_readings,
    {{lag_and_rolling_columns}},
    {{moving_sum_columns}}
FROM (SELECT *, 24 AS window_rows FROM warmed)
WINDOW series AS (PARTITION BY station_id, issued ORDER BY dt), recent AS (series ROWS 23 PRECEDING)
QUALIFY dt = issued
