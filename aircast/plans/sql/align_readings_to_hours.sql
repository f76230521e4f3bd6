-- uses: current_readings
WITH grid AS (
    SELECT station_id, unnest(generate_series(min(dt) // 3600 * 3600, max(dt) // 3600 * 3600, 3600)) AS slot
    FROM current_readings GROUP BY station_id
)
SELECT
    g.station_id, slot, count(dt) OVER (PARTITION BY g.station_id, slot) AS readings,
    dt, aqi, co, "no", no2, o3, so2, pm2_5, pm10, nh3
FROM grid g LEFT JOIN current_readings r ON r.station_id = g.station_id AND dt // 3600 * 3600 = slot
QUALIFY row_number() OVER (PARTITION BY g.station_id, slot ORDER BY dt) = 1
