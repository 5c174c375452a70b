-- Hourly low/high/exact mean/range/range percentage over ticks strictly newer than as_of - 24 hours,
-- where as_of is the newest stored primary tick time.
WITH a AS (SELECT max("timestamp") AS as_of FROM price_ticks),
t AS (
    SELECT DISTINCT id, symbol, price, "timestamp", COALESCE(source, 'binance') AS source FROM price_ticks
    UNION ALL
    SELECT DISTINCT id, symbol, price, "timestamp", COALESCE(source, 'coingecko') AS source FROM secondary_ticks
), w AS (SELECT t.* FROM t, a WHERE t."timestamp" > a.as_of - INTERVAL 24 HOUR),
g AS (
    SELECT symbol, date_trunc('hour', timezone('UTC', "timestamp")) AS hour,
           min(price) AS min_price, max(price) AS max_price,
           sum(CAST(CAST(price AS DECIMAL(28, 8)) * 100000000 AS HUGEINT)) AS s, count(*) AS n
    FROM w GROUP BY 1, 2
), r AS (
    SELECT *, CAST(CAST(max_price AS DECIMAL(28, 8)) * 100000000 AS HUGEINT)
              - CAST(CAST(min_price AS DECIMAL(28, 8)) * 100000000 AS HUGEINT) AS d,
           CAST(CAST(min_price AS DECIMAL(28, 8)) * 100000000 AS HUGEINT) AS b
    FROM g
)
SELECT symbol, hour, min_price, max_price,
       CAST(CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(18, 0)) * 0.00000001 AS DECIMAL(18, 8)) AS avg_price,
       CAST(max_price - min_price AS DECIMAL(19, 8)) AS price_range,
       CASE WHEN b = 0 THEN NULL
            ELSE CAST(CAST(sign(b) * ((2000000 * d + abs(b)) // (2 * abs(b))) AS DECIMAL(24, 0)) * 0.0001 AS DECIMAL(24, 4))
       END AS volatility_pct
FROM r
