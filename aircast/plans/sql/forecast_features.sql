-- uses: forecast_slots
WITH derived AS (
    SELECT
        * EXCLUDE (window_rows),
        {{derived_columns}}
    FROM (SELECT *, 3 AS window_rows FROM forecast_slots)
    WINDOW series AS (PARTITION BY station_id, issued ORDER BY horizon), recent AS (series ROWS 2 PRECEDING)
)
SELECT
    station_id, issued, horizon, "timestamp",
    {{prepared_columns}}
FROM derived
WINDOW peers AS (PARTITION BY station_id, issued)
