-- Lags, rolling statistics and changes of air readings, over the windows `series` and `recent`.
lag(aqi::DOUBLE) OVER series AS aqi_lag_1,
lag(co) OVER series AS co_lag_1,
lag(no2) OVER series AS no2_lag_1,
lag(pm2_5) OVER series AS pm2_5_lag_1,
lag(pm10) OVER series AS pm10_lag_1,
if(count(aqi) OVER recent = window_rows, stddev_samp(aqi) OVER recent, NULL) AS aqi_rolling_std,
if(count(aqi) OVER recent = window_rows, min(aqi::DOUBLE) OVER recent, NULL) AS aqi_rolling_min,
if(count(aqi) OVER recent = window_rows, max(aqi::DOUBLE) OVER recent, NULL) AS aqi_rolling_max,
if(count(co) OVER recent = window_rows, avg(co) OVER recent, NULL) AS co_rolling_avg,
if(count(co) OVER recent = window_rows, stddev_samp(co) OVER recent, NULL) AS co_rolling_std,
if(count(no2) OVER recent = window_rows, avg(no2) OVER recent, NULL) AS no2_rolling_avg,
if(count(no2) OVER recent = window_rows, stddev_samp(no2) OVER recent, NULL) AS no2_rolling_std,
if(count(pm2_5) OVER recent = window_rows, avg(pm2_5) OVER recent, NULL) AS pm2_5_rolling_avg,
if(count(pm2_5) OVER recent = window_rows, stddev_samp(pm2_5) OVER recent, NULL) AS pm2_5_rolling_std,
if(count(pm10) OVER recent = window_rows, avg(pm10) OVER recent, NULL) AS pm10_rolling_avg,
if(count(pm10) OVER recent = window_rows, stddev_samp(pm10) OVER recent, NULL) AS pm10_rolling_std,
co - lag(co) OVER series AS co_change_rate,
no2 - lag(no2) OVER series AS no2_change_rate,
pm2_5 - lag(pm2_5) OVER series AS pm2_5_change_rate,
pm10 - lag(pm10) OVER series AS pm10_change_rate
