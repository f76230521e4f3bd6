-- uses: checked_snapshots
SELECT * EXCLUDE (snapshot_id, landed_at, reason), snapshot_id
FROM checked_snapshots
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY station_id, "timestamp" ORDER BY landed_at DESC, snapshot_id DESC) = 1
