-- uses: history_observations
WITH measured AS (
    SELECT *
    FROM (
        SELECT COLUMNS(* EXCLUDE (station_id, "timestamp", "year", "month", "day", "hour", weekday))::DOUBLE
        FROM history_observations
    ) UNPIVOT (x FOR column_name IN (COLUMNS(*)))
), bins AS (
    SELECT
        column_name, unnest(range(1, 21))::INT AS bin,
        min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM measured GROUP BY column_name
)
SELECT
    column_name, bin, lo + ((bin - 1) * (hi - lo)) / 20 AS bin_start, lo + (bin * (hi - lo)) / 20 AS bin_end,
    count(*) FILTER (least(1 + floor((20 * (x - lo)) / (hi - lo)), 20) = bin) AS row_count
FROM bins JOIN measured USING (column_name)
GROUP BY column_name, bin, lo, hi
