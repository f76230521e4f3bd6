-- uses: slot_states
SELECT
    run_id, station_id,
    count(*) AS planned_slots,
    count(*) FILTER (state = 'ok') AS ok_slots,
    count(*) FILTER (state = 'retry') AS throttled_slots,
    count(*) FILTER (state = 'failed') AS failed_slots,
    count(*) FILTER (state = 'untried') AS untried_slots,
    sum(attempts)::BIGINT AS attempts,
    sum(wait_seconds)::BIGINT AS wait_seconds
FROM slot_states
GROUP BY run_id, station_id
