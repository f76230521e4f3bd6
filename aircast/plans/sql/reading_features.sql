-- uses: current_readings
SELECT
    station_id, dt,
    {{lag_and_rolling_columns}},
    {{moving_sum_columns}}
FROM (SELECT *, 24 AS window_rows FROM current_readings)
WINDOW series AS (PARTITION BY station_id ORDER BY dt), recent AS (series ROWS 23 PRECEDING)
