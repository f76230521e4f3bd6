-- uses: current_reports
WITH counting AS (
    SELECT station_id, issued, weather.forecast.forecastday AS elements
    FROM weather_forecasts QUALIFY row_number() OVER (PARTITION BY station_id, issued ORDER BY forecast_id DESC) = 1
), expected AS (
    SELECT station_id, issued, unnest(elements)."day" AS sky, (generate_subscripts(elements, 1) - 1)::INT AS days_ahead
    FROM counting
)
SELECT
    f.station_id, days_ahead, count(*) AS forecasts, count(report_id) AS "matched",
    avg(abs(if(isnan(sky.avgtemp_c), NULL, sky.avgtemp_c) - avgtemp_c)) AS temperature_mae,
    avg(abs(if(isnan(sky.avghumidity), NULL, sky.avghumidity) - avghumidity)) AS humidity_mae,
    avg(abs(if(isnan(sky.maxwind_kph), NULL, sky.maxwind_kph) - maxwind_kph)) AS wind_speed_mae,
    avg(abs(if(isnan(sky.totalprecip_mm), NULL, sky.totalprecip_mm) - totalprecip_mm)) AS precipitation_mae
FROM expected f
LEFT JOIN current_reports w
    ON w.station_id = f.station_id AND weather_date = DATE '1970-01-01' + (issued // 86400)::INT + days_ahead
GROUP BY ALL
