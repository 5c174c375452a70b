-- The spread report's console lines: money as the nearest double rounded to cents with separators,
-- a missing quote and its percentage shown as zero.
WITH s AS ({{cross_source_spread}})
SELECT symbol,
       symbol || ': Binance=$' || format('{:,.2f}', CAST(binance_price AS DOUBLE))
              || ' | CoinGecko=$' || format('{:,.2f}', COALESCE(CAST(coingecko_price AS DOUBLE), 0.0))
              || ' | Diff=' || CAST(COALESCE(diff_pct, CAST(0 AS DECIMAL(24, 4))) AS VARCHAR) || '%' AS line
FROM s
