-- uses: history_observations
WITH spans AS (
    SELECT
        station_id, "timestamp" AS gap_end,
        lag("timestamp") OVER series AS gap_start,
        lag("timestamp", 23) OVER series AS window_start
    FROM history_observations
    WINDOW series AS (PARTITION BY station_id ORDER BY "timestamp")
)
SELECT
    station_id, gap_start, gap_end,
    gap_end // 3600 - gap_start // 3600 - 1 AS missing_hours,
    (SELECT count(*) FROM spans w
     WHERE w.station_id = g.station_id AND w.window_start <= g.gap_start AND w.gap_end >= g.gap_end) AS affected_rows
FROM spans g
WHERE missing_hours >= 1
