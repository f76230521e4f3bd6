SELECT
    station_id,
    {{observation_columns}}
FROM (
    SELECT station_id, snapshot_id, aqi.list[1] AS air, weather.forecast.forecastday[1]."day" AS sky
    FROM history_snapshots
)
WHERE air.dt IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id, air.dt ORDER BY snapshot_id DESC) = 1
