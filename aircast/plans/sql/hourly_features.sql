-- uses: checked_snapshots
SELECT * EXCLUDE (landed_at, reason) FROM checked_snapshots WHERE reason IS NULL
