SELECT DISTINCT
    attempt_id, run_id, station_id, slot, requested_at,
    CASE WHEN air_status = 200 AND weather_status = 200 THEN 'ok'
         WHEN air_status = 429 OR weather_status = 429 THEN 'retry' ELSE 'failed' END AS outcome,
    if(outcome = 'retry', coalesce(retry_after, 60), NULL) AS delay_seconds
FROM fetch_log
