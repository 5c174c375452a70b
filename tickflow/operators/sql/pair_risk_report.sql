WITH c AS (SELECT symbol, date, close_price FROM ({{daily_ohlc}}) WHERE close_price > 0),
r AS (
    SELECT a.symbol, a.date, CAST(a.close_price AS DOUBLE) AS close, CAST(a.close_price AS DOUBLE) / CAST(b.close_price AS DOUBLE) - 1 AS ret
    FROM c a LEFT JOIN c b ON a.symbol = b.symbol AND b.date = a.date - 1
),
-- For every day, the fall from the highest close up to it.
f AS (
    SELECT a.symbol, a.date, max(b.close) AS peak, 1 - a.close / max(b.close) AS fall
    FROM r a JOIN r b ON a.symbol = b.symbol AND b.date <= a.date GROUP BY a.symbol, a.date, a.close
), w AS (
    SELECT symbol, max(fall) AS fall FROM f GROUP BY symbol
), d AS (
    SELECT w.symbol, w.fall, min(f.date) AS trough, arg_min(f.peak, f.date) AS peak FROM w JOIN f ON f.symbol = w.symbol AND f.fall = w.fall GROUP BY w.symbol, w.fall
), s AS (
    SELECT symbol, count(*) AS days, arg_max(close, date) / arg_min(close, date) - 1 AS total_return, stddev_samp(ret) AS daily_volatility FROM r GROUP BY symbol
)
SELECT s.symbol, days, total_return, daily_volatility, d.fall AS max_drawdown,
       CASE WHEN d.fall > 0 THEN (SELECT min(r.date) FROM r WHERE r.symbol = s.symbol AND r.close = d.peak) END AS peak_date,
       CASE WHEN d.fall > 0 THEN d.trough END AS trough_date
FROM s JOIN d ON s.symbol = d.symbol
