-- Ids for the parsed tracked ticks: dense in (poll_id, position) order, above every stored id.
WITH t AS ({{ingest_ticker_list}})
SELECT poll_id, position, symbol, price, "timestamp",
       (SELECT COALESCE(max(id), 0) FROM price_ticks) + row_number() OVER (ORDER BY poll_id, position) AS id
FROM t
