-- uses: planned_slots, distinct_attempts, current_readings, current_reports
SELECT
    p.run_id, p.slot, p.station_id, dt, aqi, co, "no", no2, o3, so2, pm2_5, pm10, nh3,
    avgtemp_c, avghumidity, maxwind_kph, totalprecip_mm
FROM planned_slots p
JOIN current_readings r ON r.station_id = p.station_id AND dt >= p.slot AND dt < p.slot + 3600
JOIN current_reports w ON w.station_id = p.station_id AND weather_date = DATE '1970-01-01' + (p.slot // 86400)::INT
WHERE EXISTS (SELECT 1 FROM distinct_attempts a WHERE a.run_id = p.run_id AND a.slot = p.slot AND outcome = 'ok')
QUALIFY row_number() OVER (PARTITION BY p.run_id, p.slot ORDER BY dt) = 1
