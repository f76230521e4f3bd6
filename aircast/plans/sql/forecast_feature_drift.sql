-- uses: feature_values, forecast_features
WITH known AS (
    SELECT
        column_name AS feature, count("value") AS train_count, avg("value") AS train_mean,
        stddev_samp("value") AS train_std, min("value") < max("value") AS varies
    FROM feature_values GROUP BY column_name
), expected AS (
    SELECT feature, count(x) AS forecast_count, avg(x) AS forecast_mean
    FROM (
        SELECT COLUMNS(* EXCLUDE (station_id, issued, horizon, "timestamp", season, time_of_day))::DOUBLE
        FROM forecast_features
    ) UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(*)))
    GROUP BY feature
)
SELECT
    feature, train_count, forecast_count, train_mean, train_std, forecast_mean,
    if(varies, (forecast_mean - train_mean) / train_std, NULL) AS shift
FROM known JOIN expected USING (feature)
