-- uses: history_observations
-- With two inputs, ridge is a 2 x 2 system in the centred sums of squares and products.
WITH RECURSIVE examples AS (
    SELECT aqi::DOUBLE AS y, lag(aqi::DOUBLE) OVER series AS a, avg(aqi) OVER previous AS b
    FROM history_observations WHERE aqi IS NOT NULL
    WINDOW series AS (PARTITION BY station_id ORDER BY "timestamp"),
           previous AS (series ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER previous = 24
), model AS (
    SELECT
        count(*) * var_pop(a) + 1 AS aa, count(*) * var_pop(b) + 1 AS bb, count(*) * covar_pop(a, b) AS ab,
        count(*) * covar_pop(a, y) AS ay, count(*) * covar_pop(b, y) AS yb,
        (ay * bb - yb * ab) / (aa * bb - ab * ab) AS weight_a,
        (yb * aa - ay * ab) / (aa * bb - ab * ab) AS weight_b,
        avg(y) - weight_a * avg(a) - weight_b * avg(b) AS intercept
    FROM examples HAVING count(*) > 0
), rolled AS (
    SELECT station_id, 0 AS step, max("timestamp") AS moment, list(aqi::DOUBLE ORDER BY "timestamp")[-24:] AS tail
    FROM history_observations WHERE aqi IS NOT NULL GROUP BY station_id HAVING count(*) >= 24
    UNION ALL
    SELECT
        station_id, step + 1, moment + 3600,
        list_append(tail[2:], intercept + weight_a * tail[24] + weight_b * list_avg(tail))
    FROM rolled, model WHERE step < 72
)
SELECT station_id, step, moment AS "timestamp", tail[24] AS predicted_aqi FROM rolled WHERE step > 0
