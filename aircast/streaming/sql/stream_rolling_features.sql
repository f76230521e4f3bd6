-- uses: reading_features
SELECT * FROM reading_features QUALIFY dt = max(dt) OVER (PARTITION BY station_id)
