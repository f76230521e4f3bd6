-- uses: history_observations
SELECT temperature + 0 AS temperature, aqi, count(*) AS row_count
FROM history_observations
WHERE temperature IS NOT NULL AND aqi IS NOT NULL
GROUP BY ALL
