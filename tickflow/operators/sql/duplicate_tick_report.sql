-- Stored primary keys held by two or more distinct ids.
WITH t AS (SELECT DISTINCT id, symbol, price, "timestamp" FROM price_ticks)
SELECT symbol, timezone('UTC', "timestamp") AS "timestamp", count(*) AS ids,
       count(DISTINCT price) AS distinct_prices, min(id) AS first_id, max(id) AS last_id,
       arg_min(price, id) AS first_price
FROM t GROUP BY symbol, "timestamp" HAVING count(*) >= 2
