-- uses: import_store_csv, hourly_features
SELECT *, DATE '1970-01-01' + ("timestamp" // 86400)::INT AS store_date
FROM (
    SELECT * EXCLUDE (line_id, status) FROM import_store_csv WHERE status = 'ok'
    UNION ALL
    SELECT * EXCLUDE (snapshot_id) FROM hourly_features
)
