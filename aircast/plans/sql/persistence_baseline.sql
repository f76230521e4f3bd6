-- uses: history_observations
SELECT
    station_id, count(*) AS pair_count, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
    if(min(aqi) < max(aqi), 1 - avg(miss * miss) / var_pop(aqi), NULL) AS r2
FROM (
    SELECT *, lag(aqi::DOUBLE) OVER (PARTITION BY station_id ORDER BY "timestamp") - aqi AS miss
    FROM history_observations
)
WHERE miss IS NOT NULL
GROUP BY station_id
