-- uses: history_observations
WITH correlations AS (
    SELECT station_id, feature, count(*) AS pair_count, corr(x, aqi) AS correlation
    FROM history_observations UNPIVOT (x FOR feature IN (
        co, "no", no2, o3, so2, pm2_5, pm10, nh3, temperature, humidity, wind_speed, precipitation))
    WHERE aqi IS NOT NULL
    GROUP BY station_id, feature
    HAVING min(x) < max(x) AND min(aqi) < max(aqi)
)
SELECT
    station_id,
    (row_number() OVER (PARTITION BY station_id ORDER BY round(abs(correlation), 6) DESC, feature))::INT AS "rank",
    feature, pair_count, correlation
FROM correlations
QUALIFY "rank" <= 3
