-- One stored primary row per (symbol, timestamp): the one with the smallest id.
SELECT id, symbol, price, timezone('UTC', "timestamp") AS "timestamp", timezone('UTC', created_at) AS created_at,
       source
FROM price_ticks
QUALIFY row_number() OVER (PARTITION BY symbol, "timestamp" ORDER BY id) = 1
