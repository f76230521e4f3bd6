-- uses: distinct_attempts
SELECT * EXCLUDE (requested_at) FROM distinct_attempts
