-- Latest primary price (greatest timestamp, ties to the smallest id) against the latest secondary price.
WITH b AS (
    SELECT symbol, arg_max(price, (epoch_us("timestamp"), -id)) AS binance_price
    FROM price_ticks WHERE COALESCE(source, 'binance') = 'binance' GROUP BY symbol
), c AS (
    SELECT symbol, arg_max(price, (epoch_us("timestamp"), -id)) AS coingecko_price
    FROM secondary_ticks GROUP BY symbol
), j AS (
    SELECT b.symbol, binance_price, coingecko_price,
           CAST(abs(binance_price - coingecko_price) AS DECIMAL(19, 8)) AS price_diff,
           CAST(CAST(abs(binance_price - coingecko_price) AS DECIMAL(28, 8)) * 100000000 AS HUGEINT) AS d,
           CAST(CAST(binance_price AS DECIMAL(28, 8)) * 100000000 AS HUGEINT) AS p
    FROM b LEFT JOIN c ON b.symbol = c.symbol
)
SELECT symbol, binance_price, coingecko_price, price_diff,
       CASE WHEN p = 0 OR d IS NULL THEN NULL
            ELSE CAST(CAST(sign(p) * ((2000000 * d + abs(p)) // (2 * abs(p))) AS DECIMAL(24, 0)) * 0.0001 AS DECIMAL(24, 4))
       END AS diff_pct
FROM j
