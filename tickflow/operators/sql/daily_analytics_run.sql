-- The previous day's bars (before as_of, the newest stored primary tick time) with the upsert action.
WITH b AS ({{daily_ohlc}}),
day AS (SELECT CAST(timezone('UTC', max("timestamp")) AS DATE) - 1 AS d FROM price_ticks)
SELECT b.*, CASE WHEN s.id IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM b JOIN day ON b.date = day.d LEFT JOIN daily_bars s ON s.symbol = b.symbol AND s.date = b.date
