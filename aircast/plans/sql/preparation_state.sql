-- uses: feature_values, feature_labels
SELECT column_name AS feature, 'mean' AS entry, avg("value") AS "value", count(*) - count("value") AS row_count
FROM feature_values WHERE column_name NOT IN ('timestamp', 'aqi') GROUP BY column_name
UNION ALL
SELECT column_name, "label", row_number() OVER (PARTITION BY column_name ORDER BY "label") - 1, count(*)
FROM feature_labels GROUP BY column_name, "label"
