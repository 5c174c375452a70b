-- The canonical primary ingest replayed by recursion: polls (first delivery) run in (fetched_at,
-- poll_id) order; per pair the baseline starts at the newest stored primary tick and moves, after a
-- poll, to the tick it inserted if that tick is newer. A tick is rejected outside the inclusive band,
-- skipped when its key is already stored or was inserted by an earlier poll of the run, else inserted
-- (one per pair and poll).
WITH RECURSIVE landed_polls AS (SELECT * FROM main.landed_polls WHERE source = 'binance' AND endpoint IN ('ticker_list', 'ticker_single')),
c AS ({{classify_poll_errors}}),
polls AS (SELECT * FROM c WHERE source = 'binance' AND endpoint IN ('ticker_list', 'ticker_single')),
d AS (
    SELECT poll_id, fetched_at, CASE WHEN json_valid(body) THEN body END AS jbody FROM (
        SELECT *, row_number() OVER (PARTITION BY poll_id ORDER BY landed_at, fetched_at) AS k FROM landed_polls)
    WHERE k = 1
), lt AS ({{ingest_ticker_list}}),
st AS (
    SELECT d.poll_id, 0 AS position, json_extract_string(d.jbody, '$.symbol') AS symbol,
           TRY_CAST(json_extract_string(d.jbody, '$.price') AS DECIMAL(18, 8)) AS price,
           timezone('UTC', d.fetched_at) AS ts
    FROM d JOIN polls p ON p.poll_id = d.poll_id AND p.endpoint = 'ticker_single' AND p.error_class = 'OK'
), ticks AS (
    SELECT poll_id, position, symbol, price, "timestamp" AS ts FROM lt
    WHERE poll_id IN (SELECT poll_id FROM polls WHERE error_class = 'OK')
    UNION ALL
    SELECT * FROM st WHERE symbol IN (SELECT symbol FROM symbol_dim WHERE tracked)
), l AS ({{latest_per_symbol}}),
t AS (
    SELECT ticks.*, CAST(CAST(price AS DECIMAL(28, 8)) * 100000000 AS HUGEINT) AS u,
           CAST(COALESCE(s.threshold, 0.15) * 10000 AS HUGEINT) AS t4,
           EXISTS (SELECT 1 FROM price_ticks p WHERE p.symbol = ticks.symbol AND timezone('UTC', p."timestamp") = ticks.ts)
               AS stored,
           dense_rank() OVER (PARTITION BY ticks.symbol ORDER BY ts, poll_id) AS k
    FROM ticks LEFT JOIN symbol_dim s ON s.symbol = ticks.symbol
), n AS (SELECT symbol, max(k) AS kmax FROM t GROUP BY symbol),
rec(symbol, k, L, Lts, Its) AS (
    SELECT n.symbol, 0, CAST(CAST(l.price AS DECIMAL(28, 8)) * 100000000 AS HUGEINT), l."timestamp",
           CAST(NULL AS TIMESTAMP)
    FROM n LEFT JOIN l ON l.symbol = n.symbol
    UNION ALL
    SELECT r.symbol, r.k + 1,
           CASE WHEN x.u IS NOT NULL AND (r.Lts IS NULL OR x.ts > r.Lts) THEN x.u ELSE r.L END,
           CASE WHEN x.u IS NOT NULL AND (r.Lts IS NULL OR x.ts > r.Lts) THEN x.ts ELSE r.Lts END,
           CASE WHEN x.u IS NOT NULL THEN x.ts ELSE r.Its END
    FROM rec r JOIN n ON r.symbol = n.symbol
    LEFT JOIN LATERAL (
        SELECT y.u, y.ts FROM t y
        WHERE y.symbol = r.symbol AND y.k = r.k + 1 AND y.u > 0 AND NOT y.stored
          AND y.ts IS DISTINCT FROM r.Its
          AND (r.L IS NULL OR (y.u * 10000 >= r.L * (10000 - y.t4) AND y.u * 10000 <= r.L * (10000 + y.t4)))
        ORDER BY y.position LIMIT 1) x ON true
    WHERE r.k < n.kmax
), j AS (
    SELECT t.*, t.stored OR COALESCE(t.ts = rec.Its, false) AS taken,
           (t.u > 0 AND (rec.L IS NULL OR (t.u * 10000 >= rec.L * (10000 - t.t4)
                                               AND t.u * 10000 <= rec.L * (10000 + t.t4)))) AS accepted
    FROM t JOIN rec ON rec.symbol = t.symbol AND rec.k = t.k - 1
), o AS (
    SELECT *, CASE WHEN NOT accepted THEN 'rejected'
                   WHEN NOT taken AND position = min(CASE WHEN accepted AND NOT taken THEN position END)
                                                  OVER (PARTITION BY symbol, poll_id) THEN 'inserted'
                   ELSE 'skipped' END AS outcome
    FROM j
), counts AS (
    SELECT poll_id, count(*) AS processed, count(*) FILTER (WHERE outcome = 'inserted') AS ins,
           count(*) FILTER (WHERE outcome = 'skipped') AS skp, count(*) FILTER (WHERE outcome = 'rejected') AS rej
    FROM o GROUP BY poll_id
)
SELECT p.poll_id, CASE WHEN p.error_class = 'OK' THEN 'SUCCESS' ELSE 'FAILED' END AS status, p.error_message,
       CAST(p.latency_ms AS INTEGER) AS api_latency_ms,
       CAST(COALESCE(processed, 0) AS INTEGER) AS records_processed,
       CAST(COALESCE(ins, 0) AS INTEGER) AS records_inserted,
       CAST(COALESCE(skp, 0) AS INTEGER) AS records_skipped,
       CAST(COALESCE(rej, 0) AS INTEGER) AS records_rejected
FROM polls p LEFT JOIN counts ON counts.poll_id = p.poll_id
