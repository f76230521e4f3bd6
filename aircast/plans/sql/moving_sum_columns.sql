-- Moving sums of air readings, over the window `recent`.
if(count(co) OVER recent = window_rows, sum(co) OVER recent, NULL) AS cumulative_co,
if(count(no2) OVER recent = window_rows, sum(no2) OVER recent, NULL) AS cumulative_no2,
if(count(pm2_5) OVER recent = window_rows, sum(pm2_5) OVER recent, NULL) AS cumulative_pm2_5,
if(count(pm10) OVER recent = window_rows, sum(pm10) OVER recent, NULL) AS cumulative_pm10
