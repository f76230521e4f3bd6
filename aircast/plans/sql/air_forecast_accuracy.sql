-- uses: forecast_slots, current_readings
WITH actual AS (
    SELECT * FROM current_readings QUALIFY row_number() OVER (PARTITION BY station_id, dt // 3600 ORDER BY dt) = 1
)
SELECT
    f.station_id, horizon, count(*) AS forecasts, count(dt) AS "matched",
    avg(abs(f.aqi - a.aqi)) AS aqi_mae, avg((f.aqi = a.aqi)::INT) AS aqi_hit_rate,
    sqrt(avg(pow(f.pm2_5 - a.pm2_5, 2))) AS pm2_5_rmse
FROM forecast_slots f LEFT JOIN actual a ON a.station_id = f.station_id AND dt // 3600 = "timestamp" // 3600
GROUP BY ALL
