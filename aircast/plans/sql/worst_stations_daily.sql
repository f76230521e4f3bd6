-- uses: history_observations
WITH daily AS (
    SELECT make_date("year", "month", "day") AS obs_date, station_id, count(*) AS observations, avg(aqi) AS mean_aqi
    FROM history_observations WHERE aqi IS NOT NULL GROUP BY ALL
)
SELECT
    obs_date, (row_number() OVER (PARTITION BY obs_date ORDER BY mean_aqi DESC, station_id))::INT AS "rank",
    station_id, observations, mean_aqi
FROM daily
QUALIFY "rank" <= 10
