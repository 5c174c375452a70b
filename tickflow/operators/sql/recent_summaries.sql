-- Stored bars from seven days before as_of's UTC date on, newest date first, then symbol.
WITH a AS (SELECT CAST(timezone('UTC', max("timestamp")) AS DATE) - 7 AS lo FROM price_ticks)
SELECT CAST(row_number() OVER (ORDER BY date DESC, symbol) AS INTEGER) AS position,
       symbol, date, open_price, high_price, low_price, close_price, avg_price
FROM daily_bars, a
WHERE date >= a.lo
