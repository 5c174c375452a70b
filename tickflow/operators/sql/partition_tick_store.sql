-- Every stored primary row with the UTC date of its tick time.
SELECT id, symbol, price, timezone('UTC', "timestamp") AS "timestamp", timezone('UTC', created_at) AS created_at,
       source, CAST(timezone('UTC', "timestamp") AS DATE) AS date
FROM price_ticks
