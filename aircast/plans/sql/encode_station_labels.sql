SELECT
    *,
    (dense_rank() OVER (ORDER BY city) - 1)::INT AS city_code,
    (dense_rank() OVER (ORDER BY time_zone) - 1)::INT AS time_zone_code
FROM (SELECT station_id, city, coalesce(time_zone, 'Unknown') AS time_zone FROM stations)
