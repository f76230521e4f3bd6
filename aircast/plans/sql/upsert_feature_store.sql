-- uses: import_store_csv, latest_snapshots
WITH kept AS (
    SELECT * EXCLUDE (line_id, status) FROM import_store_csv WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY station_id, "timestamp" ORDER BY line_id DESC) = 1
)
SELECT latest_snapshots.* EXCLUDE (snapshot_id), if(kept.station_id IS NULL, 'inserted', 'updated') AS action
FROM latest_snapshots LEFT JOIN kept USING (station_id, "timestamp")
UNION ALL
SELECT *, 'kept' FROM kept ANTI JOIN latest_snapshots USING (station_id, "timestamp")
