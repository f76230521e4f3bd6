WITH forecast_days AS (
    SELECT
        forecast_id, station_id, issued,
        unnest(weather.forecast.forecastday)."hour" AS elements,
        generate_subscripts(weather.forecast.forecastday, 1) - 1 AS day_index
    FROM weather_forecasts
)
SELECT
    forecast_id, day_index::INT AS day_index, hour_index::INT AS hour_index, station_id, issued,
    element.time_epoch AS "timestamp",
    if(isnan(element.temp_c), NULL, element.temp_c) AS temperature,
    if(isnan(element.humidity), NULL, element.humidity) AS humidity,
    if(isnan(element.wind_kph), NULL, element.wind_kph) AS wind_speed,
    if(isnan(element.precip_mm), NULL, element.precip_mm) AS precipitation
FROM (SELECT *, unnest(elements) AS element, generate_subscripts(elements, 1) - 1 AS hour_index FROM forecast_days)
