-- uses: planned_slots, distinct_attempts
SELECT
    run_id, slot, planned_slots.station_id,
    CASE WHEN count(attempt_id) = 0 THEN 'untried'
         WHEN bool_or(outcome = 'ok') THEN 'ok'
         ELSE last(outcome ORDER BY requested_at, attempt_id) END AS state,
    count(attempt_id) AS attempts,
    coalesce(sum(delay_seconds), 0) AS wait_seconds
FROM planned_slots LEFT JOIN distinct_attempts USING (run_id, slot)
GROUP BY ALL
