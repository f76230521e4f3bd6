-- A JSON value keeps its own spelling as text, so quoted numbers fail the casts below.
WITH documents AS (
    SELECT DISTINCT snapshot_id, station_id, landed_at, body, if(json_valid(body), body, NULL) AS document
    FROM hourly_snapshots
), parts AS (
    SELECT
        *,
        (document -> '$.timestamp')::VARCHAR AS time_text,
        (document -> '$.aqi.list[0].main.aqi')::VARCHAR AS index_text,
        document -> '$.aqi.list[0].components' AS air,
        document -> '$.weather.forecast.forecastday[0].day' AS sky
    FROM documents
)
SELECT
    snapshot_id, station_id, landed_at,
    if(time_text SIMILAR TO '-?[0-9]+', try_cast(time_text AS BIGINT), NULL) AS "timestamp",
    if(index_text SIMILAR TO '-?[0-9]+', try_cast(index_text AS INT), NULL) AS aqi,
    try_cast((air -> '$.co')::VARCHAR AS DOUBLE) AS co,
    try_cast((air -> '$.no2')::VARCHAR AS DOUBLE) AS no2,
    try_cast((air -> '$.o3')::VARCHAR AS DOUBLE) AS o3,
    try_cast((air -> '$.pm2_5')::VARCHAR AS DOUBLE) AS pm2_5,
    try_cast((air -> '$.pm10')::VARCHAR AS DOUBLE) AS pm10,
    try_cast((sky -> '$.avgtemp_c')::VARCHAR AS DOUBLE) AS temperature,
    try_cast((sky -> '$.avghumidity')::VARCHAR AS DOUBLE) AS humidity,
    try_cast((sky -> '$.maxwind_kph')::VARCHAR AS DOUBLE) AS wind_speed,
    try_cast((sky -> '$.totalprecip_mm')::VARCHAR AS DOUBLE) AS precipitation,
    CASE WHEN body IS NULL OR body SIMILAR TO '[ \t\r\n]*' THEN 'empty'
         WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
         WHEN "timestamp" IS NULL THEN 'no_timestamp'
         WHEN coalesce(json_array_length(document, '$.aqi.list'), 0) = 0 THEN 'no_reading'
         WHEN aqi + co + no2 + o3 + pm2_5 + pm10 IS NULL THEN 'incomplete_air'
         WHEN temperature + humidity + wind_speed + precipitation IS NULL THEN 'incomplete_weather' END AS reason
FROM parts
