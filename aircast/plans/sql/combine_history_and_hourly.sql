-- uses: history_observations, import_store_csv
SELECT 'history' AS source, * EXCLUDE ("year", "month", "day", "hour", weekday) FROM history_observations
UNION ALL BY NAME
SELECT 'hourly' AS source, * EXCLUDE (line_id, status) FROM import_store_csv WHERE status = 'ok'
