-- uses: history_observations
SELECT *
FROM (
    SELECT station_id, make_date("year", "month", "day") AS trend_date, avg(aqi) AS aqi
    FROM history_observations GROUP BY ALL
)
QUALIFY trend_date >= max(trend_date) OVER (PARTITION BY station_id) - 30
