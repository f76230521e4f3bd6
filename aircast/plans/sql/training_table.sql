-- uses: feature_table
SELECT
    station_id, "timestamp",
    {{prepared_columns}},
    aqi
FROM feature_table
WINDOW peers AS ()
