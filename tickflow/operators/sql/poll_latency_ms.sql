-- Whole milliseconds of request time per poll, truncated toward zero, from the poll's first delivery.
WITH d AS (
    SELECT poll_id, requested_at, fetched_at,
           row_number() OVER (PARTITION BY poll_id ORDER BY landed_at, fetched_at) AS delivery
    FROM landed_polls
)
SELECT poll_id, CAST(trunc((epoch_us(fetched_at) - epoch_us(requested_at)) / 1000) AS BIGINT) AS latency_ms
FROM d WHERE delivery = 1
