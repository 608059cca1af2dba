SELECT request_id, payload_id, q.season_requested, q.round_requested, requested_at,
       (epoch_us(load_date_time) - epoch_us(requested_at)) // 1000 AS wait_ms
FROM run_requests q
LEFT JOIN raw_race p
    ON p.season_requested = q.season_requested AND p.round_requested = q.round_requested
    AND epoch_us(load_date_time) - epoch_us(requested_at) BETWEEN 0 AND 3600000000
WHERE coalesce(job_mode, 'run') = 'run'
