-- uses: hourly_features
SELECT *, DATE '1970-01-01' + ("timestamp" // 86400)::INT AS store_date FROM hourly_features
