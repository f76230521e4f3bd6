WITH dates AS (
    SELECT
        station_id,
        (SELECT DATE '1970-01-01' + (max(aqi.list[1].dt) // 86400)::INT
         FROM history_snapshots h WHERE h.station_id = s.station_id) AS history_date,
        (SELECT DATE '1970-01-01' + (max(dt) // 86400)::INT
         FROM air_readings a WHERE a.station_id = s.station_id) AS air_date,
        (SELECT max(w.weather_date) FROM daily_weather w WHERE w.station_id = s.station_id) AS weather_date
    FROM stations s
)
SELECT *, (max(latest_date) OVER () - latest_date)::INT AS days_behind
FROM (SELECT *, greatest(history_date, air_date, weather_date) AS latest_date FROM dates)
