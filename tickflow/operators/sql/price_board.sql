-- The board as of the newest stored primary tick: correlated look-ups for every tracked pair.
WITH a AS (SELECT max("timestamp") AS as_of FROM price_ticks),
p AS (SELECT t.* FROM price_ticks t, a WHERE COALESCE(source, 'binance') = 'binance' AND "timestamp" <= as_of),
s AS (SELECT t.* FROM secondary_ticks t, a WHERE "timestamp" <= as_of),
now_ AS (SELECT symbol, price, "timestamp" FROM p QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC, id) = 1),
then_ AS (
    SELECT symbol, price FROM p, a WHERE "timestamp" <= as_of - INTERVAL 24 HOUR
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC, id) = 1
),
other AS (SELECT symbol, price FROM s QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC, id) = 1),
day_ AS (SELECT symbol, max(price) AS hi, min(price) AS lo FROM p, a WHERE "timestamp" > as_of - INTERVAL 24 HOUR GROUP BY symbol),
r AS (
    SELECT symbol, count(*) AS n FROM quality_rejects, a
    WHERE created_at > as_of - INTERVAL 24 HOUR AND created_at <= as_of GROUP BY symbol
),
j AS (
    SELECT d.symbol, now_.price AS last_price, now_."timestamp" AS last_ts, hi, lo, other.price AS coingecko_price, COALESCE(n, 0) AS n,
           CAST(CAST(now_.price AS DECIMAL(28, 8)) * 100000000 AS HUGEINT) AS x,
           CAST(CAST(then_.price AS DECIMAL(28, 8)) * 100000000 AS HUGEINT) AS y,
           CAST(CAST(other.price AS DECIMAL(28, 8)) * 100000000 AS HUGEINT) AS z
    FROM (SELECT symbol FROM symbol_dim WHERE tracked) d
    LEFT JOIN now_ USING (symbol) LEFT JOIN then_ USING (symbol) LEFT JOIN other USING (symbol)
    LEFT JOIN day_ USING (symbol) LEFT JOIN r USING (symbol)
)
SELECT symbol, last_price, last_ts,
       CASE WHEN y <> 0 THEN CAST(CAST(sign(x - y) * sign(y) * ((2000000 * abs(x - y) + abs(y)) // (2 * abs(y))) AS DECIMAL(24, 0)) * 0.0001
                                  AS DECIMAL(24, 4)) END AS change_pct,
       hi AS high_24h, lo AS low_24h, coingecko_price,
       CASE WHEN x <> 0 THEN CAST(CAST(sign(x) * ((2000000 * abs(x - z) + abs(x)) // (2 * abs(x))) AS DECIMAL(24, 0)) * 0.0001
                                  AS DECIMAL(24, 4)) END AS diff_pct,
       n AS rejects_24h
FROM j
