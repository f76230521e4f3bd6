-- uses: forecast_hours
SELECT * EXCLUDE (issued, clock), hour(clock)::INT AS "hour", day(clock)::INT AS "day", month(clock)::INT AS "month"
FROM (
    SELECT forecast_hours.*, timezone(coalesce(time_zone, 'UTC'), to_timestamp("timestamp")) AS clock
    FROM forecast_hours LEFT JOIN stations USING (station_id)
)
