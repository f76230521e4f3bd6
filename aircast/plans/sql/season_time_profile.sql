-- uses: feature_table
SELECT
    station_id, season, time_of_day, is_weekend, count(*) AS observations,
    avg(aqi) AS mean_aqi, avg(pm2_5) AS mean_pm2_5, avg(o3) AS mean_o3, avg(rain_alert) AS rain_share
FROM feature_table
GROUP BY ALL
