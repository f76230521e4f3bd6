-- uses: join_daily_weather
WITH requests AS (
    SELECT station_id, issued, issued - (issued % 86400 + 86400) % 86400 AS midnight, aqi.list AS elements, weather
    FROM (FROM air_forecasts QUALIFY air_forecast_id = max(air_forecast_id) OVER (PARTITION BY station_id, issued))
    JOIN (FROM weather_forecasts QUALIFY forecast_id = max(forecast_id) OVER (PARTITION BY station_id, issued))
    USING (station_id, issued)
), hours AS (
    SELECT
        station_id, issued, ((e.dt - midnight) // 3600)::INT AS hour_index, e,
        weather.forecast.forecastday[(e.dt - midnight) // 86400 + 1].day AS d
    FROM (SELECT *, unnest(elements) AS e, generate_subscripts(elements, 1) AS place FROM requests)
    WHERE e.dt BETWEEN midnight AND midnight + 72 * 3600 - 1
    QUALIFY place = min(place) OVER (PARTITION BY station_id, issued, hour_index)
), warmed AS (
    SELECT
        r.station_id, issued, NULL::INT AS hour_index, "timestamp", aqi,
        no2, pm2_5, pm10, temperature, humidity, wind_speed, precipitation
    FROM requests r JOIN join_daily_weather o ON o.station_id = r.station_id AND "timestamp" < midnight
    QUALIFY row_number() OVER (PARTITION BY r.station_id, issued ORDER BY "timestamp" DESC) <= 23
    UNION ALL
    SELECT
        station_id, issued, hour_index, e.dt, e.main.aqi,
        nullif(e.components.no2, 'NaN'), nullif(e.components.pm2_5, 'NaN'), nullif(e.components.pm10, 'NaN'),
        nullif(d.avgtemp_c, 'NaN'), nullif(d.avghumidity, 'NaN'),
        nullif(d.maxwind_kph, 'NaN'), nullif(d.totalprecip_mm, 'NaN')
    FROM hours
)
SELECT
    station_id, issued, hour_index, "timestamp",
    (count(*) FILTER (hour_index IS NULL) OVER series)::INT AS past_rows,
    aqi AS provider_aqi, temperature, humidity, wind_speed,
    (lag(aqi) OVER series)::DOUBLE AS aqi_lag_1,
    no2 - lag(no2) OVER series AS no2_change_rate,
    if(count(pm2_5) OVER recent = 24, avg(pm2_5) OVER recent, NULL) AS pm2_5_rolling_avg,
    if(count(pm10) OVER recent = 24, stddev_samp(pm10) OVER recent, NULL) AS pm10_rolling_std,
    if(count(precipitation) OVER recent = 24, sum(precipitation) OVER recent, NULL) AS cumulative_precipitation
FROM warmed
WINDOW series AS (PARTITION BY station_id, issued ORDER BY "timestamp"), recent AS (series ROWS 23 PRECEDING)
QUALIFY hour_index IS NOT NULL
