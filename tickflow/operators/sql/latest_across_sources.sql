-- Newest price per pair over both tables, greatest by (timestamp, source, id).
WITH t AS (
    SELECT id, symbol, price, "timestamp", COALESCE(source, 'binance') AS source FROM price_ticks
    UNION ALL
    SELECT id, symbol, price, "timestamp", COALESCE(source, 'coingecko') AS source FROM secondary_ticks
)
SELECT symbol, arg_max(price, (epoch_us("timestamp"), source, id)) AS price,
       timezone('UTC', max("timestamp")) AS "timestamp",
       arg_max(source, (epoch_us("timestamp"), source, id)) AS source
FROM t GROUP BY symbol
