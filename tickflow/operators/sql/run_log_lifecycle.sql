-- Current state of every run from its start and (when it ended) finish event.
SELECT id, timezone('UTC', run_start) AS run_start, timezone('UTC', run_end) AS run_end,
       CASE WHEN run_end IS NULL THEN 'RUNNING' ELSE status END AS status,
       CASE WHEN run_end IS NULL THEN 0 ELSE records_processed END AS records_processed,
       CASE WHEN run_end IS NULL THEN 0 ELSE records_inserted END AS records_inserted,
       CASE WHEN run_end IS NULL THEN NULL ELSE error_message END AS error_message,
       CASE WHEN run_end IS NULL THEN NULL ELSE api_latency_ms END AS api_latency_ms,
       CASE WHEN run_end IS NULL THEN NULL
            ELSE CAST(trunc((epoch_us(run_end) - epoch_us(run_start)) / 1000) AS BIGINT) END AS duration_ms
FROM run_log
