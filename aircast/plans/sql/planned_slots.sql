SELECT
    run_id, unnest(generate_series(last_slot - coalesce(days_back, 365) * 86400, last_slot, 3600)) AS slot, station_id
FROM (SELECT *, epoch_us(started_at) // 1000000 AS last_slot FROM backfill_runs)
