WITH deciding AS (
    SELECT station_id, status, if(json_valid(body), body, NULL) AS document
    FROM geocode_responses
    WHERE status IS DISTINCT FROM 429
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY requested_at DESC, response_id DESC) = 1
)
SELECT
    station_id, city,
    CASE WHEN deciding.station_id IS NULL THEN 'pending'
         WHEN status IS DISTINCT FROM 200 THEN 'failed'
         WHEN json_type(document) = 'ARRAY' AND json_array_length(document) = 0 THEN 'not_found'
         WHEN json_type(document, '$[0].lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
          AND json_type(document, '$[0].lon') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'resolved'
         ELSE 'malformed' END AS outcome,
    if(outcome = 'resolved', try_cast(document ->> '$[0].lat' AS DOUBLE), NULL) AS lat,
    if(outcome = 'resolved', try_cast(document ->> '$[0].lon' AS DOUBLE), NULL) AS lon
FROM stations LEFT JOIN deciding USING (station_id)
