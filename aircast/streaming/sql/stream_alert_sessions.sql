WITH marked AS (
    SELECT *, if(dt - lag(dt) OVER (PARTITION BY station_id ORDER BY dt, reading_id) <= 10800, 0, 1) AS begins
    FROM (SELECT DISTINCT reading_id, station_id, dt, aqi FROM air_readings WHERE aqi > 3)
)
SELECT station_id, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS alerts, max(aqi) AS peak_aqi
FROM (SELECT *, sum(begins) OVER (PARTITION BY station_id ORDER BY dt) AS incident FROM marked)
GROUP BY station_id, incident
