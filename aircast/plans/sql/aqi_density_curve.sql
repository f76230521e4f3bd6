-- uses: history_observations
WITH points AS (
    SELECT
        unnest(range(200))::INT AS point, count(aqi) AS n, min(aqi)::DOUBLE AS lo, max(aqi)::DOUBLE AS hi,
        stddev_samp(aqi) * pow(count(aqi), -0.2) AS h
    FROM history_observations HAVING min(aqi) < max(aqi)
), curve AS (
    SELECT *, (SELECT avg(exp(-pow((x - aqi) / h, 2) / 2)) FROM history_observations) / h / sqrt(2 * pi()) AS density
    FROM (SELECT *, lo + point * (hi - lo) / 199 AS x FROM points)
)
SELECT point, x, density, density * n * (hi - lo) / 20 AS scaled_count FROM curve
