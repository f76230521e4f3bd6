-- uses: planned_slots, resolve_locations
SELECT
    run_id, slot, station_id, slot + 3600 AS slot_end,
    strftime(make_timestamp(slot * 1000000), '%Y-%m-%d') AS weather_date, lat, lon
FROM planned_slots JOIN resolve_locations USING (station_id)
WHERE outcome = 'resolved'
