-- Every stored primary row with defaults filled and the first broken table rule, if any.
SELECT id, symbol, price, timezone('UTC', "timestamp") AS "timestamp", timezone('UTC', created_at) AS created_at,
       COALESCE(source, 'binance') AS source,
       CASE WHEN symbol IS NULL THEN 'NULL_SYMBOL'
            WHEN length(symbol) > 20 THEN 'SYMBOL_TOO_LONG'
            WHEN price IS NULL THEN 'NULL_PRICE'
            WHEN "timestamp" IS NULL THEN 'NULL_TIMESTAMP'
            WHEN length(COALESCE(source, 'binance')) > 20 THEN 'SOURCE_TOO_LONG' END AS violation
FROM price_ticks
