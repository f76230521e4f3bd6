-- uses: current_readings, current_reports
SELECT
    r.station_id, dt AS "timestamp", aqi, co, "no", no2, o3, so2, pm2_5, pm10, nh3,
    avgtemp_c AS temperature, avghumidity AS humidity, maxwind_kph AS wind_speed, totalprecip_mm AS precipitation
FROM current_readings r JOIN current_reports w ON w.station_id = r.station_id AND weather_date = reading_date
