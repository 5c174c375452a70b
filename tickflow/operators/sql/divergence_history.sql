-- Spread per pair and UTC hour: the hour's latest primary and secondary prices, flagged above one percent.
WITH b AS (
    SELECT symbol, date_trunc('hour', timezone('UTC', "timestamp")) AS hour,
           arg_max(price, (epoch_us("timestamp"), -id)) AS binance_price
    FROM price_ticks WHERE COALESCE(source, 'binance') = 'binance' GROUP BY 1, 2
), c AS (
    SELECT symbol, date_trunc('hour', timezone('UTC', "timestamp")) AS hour,
           arg_max(price, (epoch_us("timestamp"), -id)) AS coingecko_price
    FROM secondary_ticks GROUP BY 1, 2
), j AS (
    SELECT b.symbol, b.hour, binance_price, coingecko_price,
           CAST(abs(binance_price - coingecko_price) AS DECIMAL(19, 8)) AS price_diff,
           CAST(CAST(abs(binance_price - coingecko_price) AS DECIMAL(28, 8)) * 100000000 AS HUGEINT) AS d,
           CAST(CAST(binance_price AS DECIMAL(28, 8)) * 100000000 AS HUGEINT) AS p
    FROM b LEFT JOIN c ON b.symbol = c.symbol AND b.hour = c.hour
), k AS (
    SELECT *, CASE WHEN p = 0 OR d IS NULL THEN NULL
                   ELSE CAST(CAST(sign(p) * ((2000000 * d + abs(p)) // (2 * abs(p))) AS DECIMAL(24, 0)) * 0.0001
                             AS DECIMAL(24, 4)) END AS diff_pct
    FROM j
)
SELECT symbol, hour, binance_price, coingecko_price, price_diff, diff_pct,
       CASE WHEN diff_pct IS NULL THEN NULL ELSE diff_pct > 1 END AS divergent
FROM k
