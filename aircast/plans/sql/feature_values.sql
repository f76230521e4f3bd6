-- uses: feature_table
SELECT *
FROM (
    SELECT station_id, "timestamp" AS moment, COLUMNS(* EXCLUDE (station_id, season, time_of_day))::DOUBLE
    FROM feature_table
) UNPIVOT INCLUDE NULLS ("value" FOR column_name IN (COLUMNS(* EXCLUDE (station_id, moment))))
