-- uses: feature_table
SELECT * FROM (SELECT season, time_of_day FROM feature_table) UNPIVOT ("label" FOR column_name IN (season, time_of_day))
