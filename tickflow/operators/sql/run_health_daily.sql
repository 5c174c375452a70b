-- Daily ingest health from the run log.
SELECT CAST(timezone('UTC', run_start) AS DATE) AS date, count(*) AS runs,
       count(*) FILTER (WHERE status = 'SUCCESS') AS succeeded,
       count(*) FILTER (WHERE status = 'FAILED') AS failed,
       count(*) FILTER (WHERE status = 'RUNNING') AS running,
       count(*) FILTER (WHERE status = 'FAILED' AND error_message = 'API_TIMEOUT') AS timeouts,
       count(*) FILTER (WHERE status = 'FAILED' AND starts_with(error_message, 'HTTP_')) AS http_errors,
       count(*) FILTER (WHERE status = 'FAILED' AND NOT COALESCE(error_message = 'API_TIMEOUT'
                        OR starts_with(error_message, 'HTTP_'), false)) AS other_errors,
       avg(CAST(api_latency_ms AS DOUBLE)) FILTER (WHERE status = 'SUCCESS') AS mean_latency_ms,
       CAST(COALESCE(sum(COALESCE(records_inserted, 0)), 0) AS BIGINT) AS inserted
FROM run_log GROUP BY 1
