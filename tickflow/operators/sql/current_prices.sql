-- Tracked prices of each successful primary ticker list by symbol, as console lines.
WITH t AS ({{ingest_ticker_list}}),
f AS (SELECT poll_id, symbol, arg_min(price, position) AS price FROM t GROUP BY poll_id, symbol)
SELECT poll_id, symbol,
       CAST(row_number() OVER (PARTITION BY poll_id ORDER BY symbol) AS INTEGER) AS position,
       price, symbol || ': $' || format('{:,.2f}', CAST(price AS DOUBLE)) AS line
FROM f
