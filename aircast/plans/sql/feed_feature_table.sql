-- uses: join_daily_weather
WITH observations AS (
    SELECT
        station_id, "timestamp", year(clock)::INT AS "year", month(clock)::INT AS "month", day(clock)::INT AS "day",
        hour(clock)::INT AS "hour", (isodow(clock) - 1)::INT AS weekday, * EXCLUDE (station_id, "timestamp", clock)
    FROM (SELECT *, make_timestamp("timestamp" * 1000000) AS clock FROM join_daily_weather)
)
SELECT
    * EXCLUDE (window_rows),
    {{derived_columns}}
FROM (SELECT *, 24 AS window_rows FROM observations)
WINDOW series AS (PARTITION BY station_id ORDER BY "timestamp"), recent AS (series ROWS 23 PRECEDING)
