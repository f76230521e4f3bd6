-- uses: current_readings, forecast_hours
SELECT r.station_id, dt, aqi, pm2_5, forecast_id, temperature, humidity, wind_speed, precipitation
FROM current_readings r
LEFT JOIN forecast_hours f ON f.station_id = r.station_id AND "timestamp" = dt // 3600 * 3600 AND issued <= "timestamp"
QUALIFY row_number() OVER (
    PARTITION BY r.station_id, dt ORDER BY issued DESC, forecast_id DESC, day_index, hour_index) = 1
