-- Gaps of at least ten minutes between consecutive distinct primary tick times of a pair.
WITH t AS (SELECT DISTINCT symbol, "timestamp" FROM price_ticks),
g AS (
    SELECT symbol, lag("timestamp") OVER (PARTITION BY symbol ORDER BY "timestamp") AS gap_start,
           "timestamp" AS gap_end
    FROM t
)
SELECT symbol, timezone('UTC', gap_start) AS gap_start, timezone('UTC', gap_end) AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 1000000.0 AS gap_seconds
FROM g
WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) >= 600000000
