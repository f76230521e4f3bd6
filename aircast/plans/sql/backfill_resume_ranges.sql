-- uses: slot_states
SELECT run_id, min(slot) AS first_slot, max(slot) AS last_slot, station_id, count(*) AS slots
FROM (
    SELECT *, slot - 3600 * row_number() OVER (PARTITION BY run_id ORDER BY slot) AS stretch
    FROM slot_states WHERE state != 'ok'
)
GROUP BY run_id, station_id, stretch
