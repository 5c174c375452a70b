-- Bars of the day before as_of (the newest stored primary tick time) merged into the stored bars:
-- an existing key keeps its id, a new key gets the next id in (symbol, date) order.
WITH b AS ({{daily_ohlc}}),
day AS (SELECT CAST(timezone('UTC', max("timestamp")) AS DATE) - 1 AS d FROM price_ticks),
batch AS (SELECT b.* FROM b, day WHERE b.date = day.d),
j AS (
    SELECT batch.symbol, batch.date, s.id AS stored_id
    FROM batch LEFT JOIN daily_bars s ON s.symbol = batch.symbol AND s.date = batch.date
)
SELECT symbol, date,
       CASE WHEN stored_id IS NULL THEN 'inserted' ELSE 'updated' END AS action,
       COALESCE(stored_id, (SELECT COALESCE(max(id), 0) FROM daily_bars)
                + row_number() OVER (PARTITION BY stored_id IS NULL ORDER BY symbol, date)) AS id
FROM j
