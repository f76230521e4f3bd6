-- uses: history_observations
WITH raw AS (
    SELECT
        station_id,
        count(*) AS snapshots,
        count(*) FILTER (coalesce(len(aqi.list), 0) = 0) AS empty_air,
        count(*) FILTER (len(aqi.list) > 0 AND aqi.list[1].dt IS NULL) AS no_time
    FROM history_snapshots GROUP BY station_id
)
SELECT
    station_id, snapshots, empty_air, no_time,
    snapshots - empty_air - no_time - count("timestamp") AS superseded,
    count("timestamp") AS observations,
    count("timestamp") FILTER (aqi IS NULL) AS no_index,
    count("timestamp") FILTER (co + "no" + no2 + o3 + so2 + pm2_5 + pm10 + nh3 IS NULL) AS incomplete_air,
    count("timestamp") FILTER (temperature + humidity + wind_speed + precipitation IS NULL) AS incomplete_weather
FROM raw LEFT JOIN history_observations USING (station_id)
GROUP BY station_id, snapshots, empty_air, no_time
