-- uses: current_readings
SELECT
    station_id, dt, count(*) OVER recent AS readings,
    min(aqi) OVER recent AS aqi_min, max(aqi) OVER recent AS aqi_max,
    avg(pm2_5) OVER recent AS pm2_5_avg, stddev_samp(pm2_5) OVER recent AS pm2_5_std
FROM current_readings
WINDOW recent AS (PARTITION BY station_id ORDER BY dt RANGE 86399 PRECEDING)
