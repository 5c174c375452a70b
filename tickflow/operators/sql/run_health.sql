-- Runs by status that started strictly after as_of - 24 hours (as_of: the newest stored primary tick time).
WITH a AS (SELECT max("timestamp") AS as_of FROM price_ticks)
SELECT status, count(*) AS runs
FROM run_log, a
WHERE run_start > a.as_of - INTERVAL 24 HOUR
GROUP BY status
