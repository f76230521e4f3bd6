-- The 54 features, filled and encoded within the window `peers`.
"year", "month", "day", "hour", weekday,
coalesce(
    COLUMNS('^(co|no|no2|o3|so2|pm2_5|pm10|nh3|temperature|humidity|wind_speed|precipitation)$'),
    avg(COLUMNS('^(co|no|no2|o3|so2|pm2_5|pm10|nh3|temperature|humidity|wind_speed|precipitation)$')) OVER peers),
(dense_rank() OVER (peers ORDER BY season) - 1)::INT AS season,
is_weekend,
(dense_rank() OVER (peers ORDER BY time_of_day) - 1)::INT AS time_of_day,
coalesce(
    COLUMNS('_lag_|_rolling_|_change_rate|_interaction|cumulative_'),
    avg(COLUMNS('_lag_|_rolling_|_change_rate|_interaction|cumulative_')) OVER peers),
high_pollution_alert, rain_alert,
coalesce(COLUMNS('_squared'), avg(COLUMNS('_squared')) OVER peers)
