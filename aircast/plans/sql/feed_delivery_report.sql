WITH deliveries AS (
    SELECT
        *,
        epoch_us(received_at) // 1000000 - dt AS delay,
        count(DISTINCT reading_id) OVER (PARTITION BY station_id, dt) AS versions
    FROM air_readings
)
SELECT
    station_id, DATE '1970-01-01' + (dt // 86400)::INT AS reading_date,
    count(*) AS delivered,
    count(DISTINCT reading_id) AS messages,
    count(DISTINCT dt) AS readings,
    count(DISTINCT dt) FILTER (versions > 1) AS revised_readings,
    count(DISTINCT reading_id) FILTER (delay > 3600) AS late_messages,
    max(delay) AS max_delay_seconds,
    count(DISTINCT reading_id) FILTER (
        co < 0 OR "no" < 0 OR no2 < 0 OR o3 < 0 OR so2 < 0 OR pm2_5 < 0 OR pm10 < 0 OR nh3 < 0) AS negative_messages
FROM deliveries
GROUP BY ALL
