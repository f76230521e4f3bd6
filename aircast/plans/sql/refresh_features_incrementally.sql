-- uses: current_readings, reading_features
SELECT
    reading_features.*,
    bool_or(epoch_us(received_at) > (dt + 3600) * 1000000)
        OVER (PARTITION BY station_id ORDER BY dt ROWS 23 PRECEDING) AS refreshed
FROM reading_features JOIN current_readings USING (station_id, dt)
