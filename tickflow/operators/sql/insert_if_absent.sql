-- Parsed tracked ticks marked inserted when neither the store nor an earlier arrival
-- (timestamp, poll_id, position) holds their (symbol, timestamp).
WITH t AS ({{ingest_ticker_list}}),
k AS (SELECT DISTINCT symbol, timezone('UTC', "timestamp") AS ts FROM price_ticks),
r AS (SELECT *, row_number() OVER (PARTITION BY symbol, "timestamp" ORDER BY "timestamp", poll_id, position) AS n
      FROM t)
SELECT poll_id, position, symbol, price, "timestamp",
       CASE WHEN n = 1 AND NOT EXISTS (SELECT 1 FROM k WHERE k.symbol = r.symbol AND k.ts = r."timestamp")
            THEN 'inserted' ELSE 'skipped' END AS outcome
FROM r
