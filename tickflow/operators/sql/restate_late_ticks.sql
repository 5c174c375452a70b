-- Bars recomputed for every day touched by a tick stored after the newest stored primary tick time.
WITH b AS ({{daily_ohlc}}),
since AS (SELECT max("timestamp") AS t FROM price_ticks),
late AS (
    SELECT "timestamp" FROM price_ticks, since WHERE created_at > since.t
    UNION ALL
    SELECT "timestamp" FROM secondary_ticks, since WHERE created_at > since.t
), touched AS (SELECT DISTINCT CAST(timezone('UTC', "timestamp") AS DATE) AS date FROM late)
SELECT b.*, CASE WHEN s.id IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM b JOIN touched t ON b.date = t.date LEFT JOIN daily_bars s ON s.symbol = b.symbol AND s.date = b.date
