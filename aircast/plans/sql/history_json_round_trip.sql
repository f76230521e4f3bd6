SELECT
    snapshot_id, station_id,
    coalesce(len(aqi.list), 0)::INT AS air_items,
    coalesce(len(weather.forecast.forecastday), 0)::INT AS weather_days,
    coalesce(len(all_hours), 0)::INT AS weather_hours,
    aqi.list[1].dt AS first_dt,
    list_sum([if(isnan(item.components.pm2_5), NULL, item.components.pm2_5) FOR item IN aqi.list]) AS pm2_5_sum,
    list_max([if(isnan(item.temp_c), NULL, item.temp_c) FOR item IN all_hours]) AS max_temp_c
FROM (SELECT *, flatten([item."hour" FOR item IN weather.forecast.forecastday]) AS all_hours FROM history_snapshots)
