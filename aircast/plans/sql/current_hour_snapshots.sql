-- uses: resolve_locations, current_readings, current_reports
WITH latest AS (
    SELECT *, dt // 3600 * 3600 AS "timestamp"
    FROM current_readings
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY dt // 3600 DESC, dt) = 1
), fetched AS (
    SELECT
        l.station_id, r.* EXCLUDE (station_id), w.* EXCLUDE (station_id),
        CASE WHEN l.outcome != 'resolved' THEN 'no_location' WHEN dt IS NULL THEN 'no_reading'
             WHEN report_id IS NULL THEN 'no_weather' ELSE 'saved' END AS outcome
    FROM resolve_locations l
    LEFT JOIN latest r ON r.station_id = l.station_id
    LEFT JOIN current_reports w ON w.station_id = l.station_id AND weather_date = reading_date
)
SELECT
    station_id, outcome, "timestamp",
    if(outcome = 'saved', COLUMNS('^(dt|aqi|co|no|no2|o3|so2|pm2_5|pm10|nh3|avg.*|maxwind_kph|totalprecip_mm)$'), NULL)
FROM fetched
