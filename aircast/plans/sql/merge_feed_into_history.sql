-- uses: history_observations, join_daily_weather
SELECT feed.*, if(history.station_id IS NULL, 'inserted', 'updated') AS action
FROM join_daily_weather feed LEFT JOIN history_observations history USING (station_id, "timestamp")
UNION ALL
SELECT * EXCLUDE ("year", "month", "day", "hour", weekday), 'kept'
FROM history_observations ANTI JOIN join_daily_weather USING (station_id, "timestamp")
