-- uses: latest_snapshots
SELECT * FROM latest_snapshots
