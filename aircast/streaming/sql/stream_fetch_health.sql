-- uses: distinct_attempts
SELECT
    window_start, count(*) AS attempts,
    count(*) FILTER (outcome = 'ok') AS ok_count,
    count(*) FILTER (outcome = 'retry') AS retry_count,
    count(*) FILTER (outcome = 'failed') AS failed_count,
    coalesce(sum(delay_seconds), 0)::BIGINT AS wait_seconds
FROM (SELECT *, (epoch_us(requested_at) // 900000000 - unnest(range(4))) * 900 AS window_start FROM distinct_attempts)
GROUP BY window_start
