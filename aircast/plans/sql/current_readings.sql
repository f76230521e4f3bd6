SELECT
    reading_id, station_id, dt, received_at, aqi,
    if(isnan(co), NULL, co) AS co,
    if(isnan("no"), NULL, "no") AS "no",
    if(isnan(no2), NULL, no2) AS no2,
    if(isnan(o3), NULL, o3) AS o3,
    if(isnan(so2), NULL, so2) AS so2,
    if(isnan(pm2_5), NULL, pm2_5) AS pm2_5,
    if(isnan(pm10), NULL, pm10) AS pm10,
    if(isnan(nh3), NULL, nh3) AS nh3,
    DATE '1970-01-01' + (dt // 86400)::INT AS reading_date
FROM air_readings
QUALIFY row_number() OVER (PARTITION BY station_id, dt ORDER BY received_at DESC, reading_id DESC) = 1
