-- uses: feature_values
WITH pairs AS (
    SELECT
        a.column_name AS column_a, b.column_name AS column_b,
        if(b."value" IS NULL, NULL, a."value") AS x, if(a."value" IS NULL, NULL, b."value") AS y
    FROM feature_values a JOIN feature_values b USING (station_id, moment)
)
SELECT
    column_a, column_b, count(x) AS pair_count,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM pairs
GROUP BY column_a, column_b
