-- Both tick tables as one bag without ids.
SELECT symbol, price, timezone('UTC', "timestamp") AS "timestamp", timezone('UTC', created_at) AS created_at, source
FROM price_ticks
UNION ALL
SELECT symbol, price, timezone('UTC', "timestamp"), timezone('UTC', created_at), source
FROM secondary_ticks
