WITH classified AS (
    SELECT
        line_id, station_id, regexp_replace(line, '\r$', '') AS content, string_split(content, ',') AS fields,
        CASE WHEN content = '' THEN 'blank'
             WHEN starts_with(content, 'timestamp,') THEN 'header'
             WHEN len(fields) = 11 AND fields[1] SIMILAR TO '[0-9]{1,10}' AND fields[2] SIMILAR TO '([0-9]{1,3}(\.0)?)?'
              AND list_bool_and([
                    item = '' OR (item SIMILAR TO '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'
                                  AND coalesce(isfinite(try_cast(item AS DOUBLE)), false))
                    FOR item IN fields[3:]]) THEN 'ok'
             ELSE 'malformed' END AS status
    FROM store_lines
)
SELECT
    line_id, station_id, status, n[1]::BIGINT AS "timestamp", n[2]::INT AS aqi,
    n[3] AS co, n[4] AS no2, n[5] AS o3, n[6] AS pm2_5, n[7] AS pm10,
    n[8] AS temperature, n[9] AS humidity, n[10] AS wind_speed, n[11] AS precipitation
FROM (SELECT *, if(status = 'ok', [try_cast(item AS DOUBLE) FOR item IN fields], NULL) AS n FROM classified)
