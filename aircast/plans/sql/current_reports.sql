SELECT
    report_id, station_id, weather_date,
    if(isnan(avgtemp_c), NULL, avgtemp_c) AS avgtemp_c,
    if(isnan(avghumidity), NULL, avghumidity) AS avghumidity,
    if(isnan(maxwind_kph), NULL, maxwind_kph) AS maxwind_kph,
    if(isnan(totalprecip_mm), NULL, totalprecip_mm) AS totalprecip_mm
FROM daily_weather
QUALIFY row_number() OVER (PARTITION BY station_id, weather_date ORDER BY received_at DESC, report_id DESC) = 1
