-- Every stored primary row, rows written before the source column reading 'binance'.
SELECT id, symbol, price, timezone('UTC', "timestamp") AS "timestamp", timezone('UTC', created_at) AS created_at,
       COALESCE(source, 'binance') AS source
FROM price_ticks
