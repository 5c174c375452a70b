-- BTCUSDT single-ticker polls loaded without a gate: inserted unless the key is stored or came earlier.
WITH d AS (
    SELECT poll_id, fetched_at, CASE WHEN json_valid(body) THEN body END AS jbody,
           row_number() OVER (PARTITION BY poll_id ORDER BY landed_at, fetched_at) AS k
    FROM landed_polls
    WHERE source = 'binance' AND endpoint = 'ticker_single' AND NOT timed_out AND http_status = 200
), t AS (
    SELECT poll_id, fetched_at FROM d
    WHERE k = 1 AND json_type(jbody) = 'OBJECT' AND json_extract_string(jbody, '$.symbol') = 'BTCUSDT'
      AND TRY_CAST(json_extract_string(jbody, '$.price') AS DECIMAL(18, 8)) IS NOT NULL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY fetched_at ORDER BY fetched_at, poll_id) AS n,
           EXISTS (SELECT 1 FROM price_ticks p WHERE p.symbol = 'BTCUSDT' AND p."timestamp" = t.fetched_at) AS stored
    FROM t
), o AS (SELECT count(*) FILTER (WHERE n = 1 AND NOT stored) AS inserted,
                count(*) FILTER (WHERE n > 1 OR stored) AS skipped FROM r)
SELECT inserted, skipped, (SELECT count(*) FROM price_ticks) + inserted AS total_rows FROM o
