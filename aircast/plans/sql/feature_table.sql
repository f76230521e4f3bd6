-- uses: history_observations
SELECT
    * EXCLUDE (window_rows),
    {{derived_columns}}
FROM (SELECT *, 24 AS window_rows FROM history_observations)
WINDOW series AS (PARTITION BY station_id ORDER BY "timestamp"), recent AS (series ROWS 23 PRECEDING)
