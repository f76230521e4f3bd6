-- uses: current_readings
SELECT station_id, reading_date AS trend_date, count(*) AS readings, avg(aqi) AS aqi
FROM current_readings
GROUP BY station_id, reading_date
QUALIFY reading_date >= max(reading_date) OVER (PARTITION BY station_id) - 30
