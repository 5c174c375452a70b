-- Daily bars over both tick tables, exact: prices in integer units of 1e-8,
-- the mean rounded half away from zero once.
WITH t AS (
    SELECT DISTINCT id, symbol, price, "timestamp", COALESCE(source, 'binance') AS source FROM price_ticks
    UNION ALL
    SELECT DISTINCT id, symbol, price, "timestamp", COALESCE(source, 'coingecko') AS source FROM secondary_ticks
), u AS (
    SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS d,
           CAST(CAST(price AS DECIMAL(28, 8)) * 100000000 AS HUGEINT) AS units
    FROM t
), g AS (
    SELECT symbol, d,
           first(price ORDER BY "timestamp", source, id) AS open_price,
           max(price) AS high_price,
           min(price) AS low_price,
           first(price ORDER BY "timestamp" DESC, source DESC, id DESC) AS close_price,
           sum(units) AS s, count(*) AS n,
           list_sort(list(DISTINCT source)) AS sources
    FROM u GROUP BY symbol, d
)
SELECT symbol, d AS date, open_price, high_price, low_price, close_price,
       CAST(CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(18, 0)) * 0.00000001 AS DECIMAL(18, 8)) AS avg_price,
       CAST(n AS INTEGER) AS record_count, sources
FROM g
