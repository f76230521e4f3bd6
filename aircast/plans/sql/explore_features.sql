-- uses: feature_values, feature_labels
SELECT
    column_name, 'numeric' AS kind, count(*) AS row_count, count("value") AS non_null,
    avg("value") AS mean, stddev_samp("value") AS std, min("value") AS "min",
    quantile_cont("value", 0.25) AS q25, quantile_cont("value", 0.5) AS q50, quantile_cont("value", 0.75) AS q75,
    max("value") AS "max"
FROM feature_values GROUP BY column_name
UNION ALL BY NAME
SELECT column_name, 'text' AS kind, count(*) AS row_count, count("label") AS non_null
FROM feature_labels GROUP BY column_name
