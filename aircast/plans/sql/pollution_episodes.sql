-- uses: current_readings
WITH marked AS (
    SELECT *, if(lag(aqi) OVER series > 3 AND dt - lag(dt) OVER series <= 3600, 0, 1) AS begins
    FROM current_readings WINDOW series AS (PARTITION BY station_id ORDER BY dt)
)
SELECT
    station_id, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS readings,
    max(aqi) AS peak_aqi, max(pm2_5) AS peak_pm2_5
FROM (SELECT *, sum(begins) OVER (PARTITION BY station_id ORDER BY dt) AS episode FROM marked WHERE aqi > 3)
GROUP BY station_id, episode
