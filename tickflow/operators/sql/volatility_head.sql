-- The first ten hourly volatility rows by symbol, newest hour first, as report lines.
WITH v AS ({{hourly_volatility}}),
o AS (SELECT *, row_number() OVER (ORDER BY symbol, hour DESC) AS position FROM v)
SELECT CAST(position AS INTEGER) AS position, symbol, hour, avg_price, volatility_pct,
       symbol || ' @ ' || strftime(hour, '%Y-%m-%d %H:%M:%S') || '+00:00: Avg=$'
              || format('{:,.2f}', CAST(avg_price AS DOUBLE)) || ' | Vol=' || CAST(volatility_pct AS VARCHAR) || '%'
           AS line
FROM o WHERE position <= 10
