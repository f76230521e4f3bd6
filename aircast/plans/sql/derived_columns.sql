-- The 37 derived columns, over the windows `series` and `recent`, the second of `window_rows` rows.
CASE WHEN "month" IN (12, 1, 2) THEN 'winter' WHEN "month" IN (3, 4, 5) THEN 'spring'
     WHEN "month" IN (6, 7, 8) THEN 'summer' ELSE 'fall' END AS season,
(weekday >= 5)::INT AS is_weekend,
CASE WHEN "hour" >= 18 THEN 'evening' WHEN "hour" >= 12 THEN 'afternoon'
     WHEN "hour" >= 6 THEN 'morning' ELSE 'night' END AS time_of_day,
{{lag_and_rolling_columns}},
temperature - lag(temperature) OVER series AS temperature_change_rate,
humidity - lag(humidity) OVER series AS humidity_change_rate,
wind_speed - lag(wind_speed) OVER series AS wind_speed_change_rate,
temperature * humidity AS temp_humidity_interaction,
wind_speed * pm2_5 AS wind_pm2_5_interaction,
if(count(precipitation) OVER recent = window_rows, sum(precipitation) OVER recent, NULL) AS cumulative_precipitation,
{{moving_sum_columns}},
if(aqi > 150, 1, 0) AS high_pollution_alert,
if(precipitation > 0, 1, 0) AS rain_alert,
temperature * temperature AS temperature_squared,
humidity * humidity AS humidity_squared
