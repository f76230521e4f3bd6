SELECT
    station_id, issued, horizon,
    {{observation_columns}}
FROM (
    SELECT * EXCLUDE (aqi, weather), aqi.list[1] AS air, weather.forecast.forecastday[1]."day" AS sky
    FROM forecast_snapshots
)
WHERE air.dt IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id, issued, horizon ORDER BY snapshot_id DESC) = 1
