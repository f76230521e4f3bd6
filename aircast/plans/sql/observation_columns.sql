-- The 19 observation columns, from a snapshot's first air element `air` and first day summary `sky`.
air.dt AS "timestamp",
year(make_timestamp(air.dt * 1000000))::INT AS "year",
month(make_timestamp(air.dt * 1000000))::INT AS "month",
day(make_timestamp(air.dt * 1000000))::INT AS "day",
hour(make_timestamp(air.dt * 1000000))::INT AS "hour",
(isodow(make_timestamp(air.dt * 1000000)) - 1)::INT AS weekday,
air.main.aqi AS aqi,
if(isnan(air.components.co), NULL, air.components.co) AS co,
if(isnan(air.components."no"), NULL, air.components."no") AS "no",
if(isnan(air.components.no2), NULL, air.components.no2) AS no2,
if(isnan(air.components.o3), NULL, air.components.o3) AS o3,
if(isnan(air.components.so2), NULL, air.components.so2) AS so2,
if(isnan(air.components.pm2_5), NULL, air.components.pm2_5) AS pm2_5,
if(isnan(air.components.pm10), NULL, air.components.pm10) AS pm10,
if(isnan(air.components.nh3), NULL, air.components.nh3) AS nh3,
if(isnan(sky.avgtemp_c), NULL, sky.avgtemp_c) AS temperature,
if(isnan(sky.avghumidity), NULL, sky.avghumidity) AS humidity,
if(isnan(sky.maxwind_kph), NULL, sky.maxwind_kph) AS wind_speed,
if(isnan(sky.totalprecip_mm), NULL, sky.totalprecip_mm) AS precipitation
