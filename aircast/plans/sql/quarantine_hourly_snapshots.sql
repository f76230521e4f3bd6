-- uses: checked_snapshots
SELECT snapshot_id, station_id, reason FROM checked_snapshots WHERE reason IS NOT NULL
