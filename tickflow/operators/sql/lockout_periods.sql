-- Maximal runs of at least ten consecutive rejected ticks per pair, in (timestamp, id) order.
WITH h AS ({{validate_history}}),
o AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY "timestamp", id) AS r,
           count(*) FILTER (WHERE outcome <> 'rejected')
               OVER (PARTITION BY symbol ORDER BY "timestamp", id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS kept,
           count(*) OVER (PARTITION BY symbol) AS n
    FROM h
), runs AS (
    SELECT symbol, kept, min("timestamp") AS start_ts, max("timestamp") AS end_ts, count(*) AS rejected_ticks,
           max(baseline_price) AS baseline_price, max(r) AS last_r, max(n) AS n
    FROM o WHERE outcome = 'rejected' GROUP BY symbol, kept
)
SELECT symbol, start_ts, end_ts, rejected_ticks, baseline_price, last_r = n AS open
FROM runs WHERE rejected_ticks >= 10
