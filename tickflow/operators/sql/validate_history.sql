-- The gate replayed by recursion: per pair, polls (ticks sharing a timestamp)
-- in time order; the baseline carried from poll to poll is the price of the
-- smallest-id accepted tick of the last poll that accepted one. Integer units
-- of 1e-8 (prices) and 1e-4 (thresholds) keep every comparison exact.
WITH RECURSIVE t AS (
    SELECT DISTINCT p.id, p.symbol, p.price, p."timestamp",
           CAST(CAST(p.price AS DECIMAL(28, 8)) * 100000000 AS HUGEINT) AS u,
           CAST(COALESCE(d.threshold, 0.15) * 10000 AS HUGEINT) AS t4,
           COALESCE(d.threshold, 0.15) AS thr
    FROM price_ticks p LEFT JOIN symbol_dim d ON p.symbol = d.symbol
), k AS (
    SELECT *, dense_rank() OVER (PARTITION BY symbol ORDER BY "timestamp") AS k FROM t
), n AS (
    SELECT symbol, max(k) AS kmax FROM k GROUP BY symbol
), rec(symbol, k, L) AS (
    SELECT symbol, 0, CAST(NULL AS HUGEINT) FROM n
    UNION ALL
    SELECT r.symbol, r.k + 1,
           COALESCE((SELECT x.u FROM k x
                     WHERE x.symbol = r.symbol AND x.k = r.k + 1 AND x.u > 0
                       AND (r.L IS NULL OR (x.u * 10000 >= r.L * (10000 - x.t4) AND x.u * 10000 <= r.L * (10000 + x.t4)))
                     ORDER BY x.id LIMIT 1), r.L)
    FROM rec r JOIN n ON r.symbol = n.symbol
    WHERE r.k < n.kmax
), j AS (
    SELECT k.*, rec.L,
           CASE WHEN k.u <= 0 THEN 'PRICE_ZERO_OR_NEGATIVE'
                WHEN rec.L IS NULL THEN 'ACCEPTED'
                WHEN k.u * 10000 < rec.L * (10000 - k.t4) THEN 'PRICE_DROP_ANOMALY'
                WHEN k.u * 10000 > rec.L * (10000 + k.t4) THEN 'PRICE_SPIKE_ANOMALY'
                ELSE 'ACCEPTED' END AS verdict
    FROM k JOIN rec ON rec.symbol = k.symbol AND rec.k = k.k - 1
), o AS (
    SELECT *, CASE WHEN verdict <> 'ACCEPTED' THEN 'rejected'
                   WHEN id = min(CASE WHEN verdict = 'ACCEPTED' THEN id END)
                             OVER (PARTITION BY symbol, k) THEN 'inserted'
                   ELSE 'skipped' END AS outcome,
           CAST(CAST(L AS DECIMAL(38, 0)) * 0.00000001 AS DECIMAL(18, 8)) AS baseline_price
    FROM j
)
SELECT id, symbol, timezone('UTC', "timestamp") AS "timestamp", price, verdict, outcome, baseline_price,
       CASE WHEN price > 0 AND baseline_price IS NOT NULL
            THEN CAST(round(baseline_price - baseline_price * thr, 8) AS DECIMAL(18, 8)) END AS expected_range_min,
       CASE WHEN price > 0 AND baseline_price IS NOT NULL
            THEN CAST(round(baseline_price + baseline_price * thr, 8) AS DECIMAL(18, 8)) END AS expected_range_max
FROM o
