-- The gate replayed by recursion over polls (ticks of a pair that share a
-- timestamp), where a price that the secondary feed confirms is always accepted:
-- its latest quote is at most an hour old and, rounded, at most one percent away.
WITH RECURSIVE q AS (
    SELECT symbol, "timestamp" AS ts, arg_min(price, id) AS quote FROM secondary_ticks GROUP BY ALL
), p AS (
    SELECT DISTINCT id, symbol, price, "timestamp" FROM price_ticks
), t AS (
    SELECT p.*, CAST(CAST(p.price AS DECIMAL(28, 8)) * 100000000 AS HUGEINT) AS u,
           CAST(COALESCE(d.threshold, 0.15) * 10000 AS HUGEINT) AS t4,
           COALESCE(epoch_us(p."timestamp") - epoch_us(q.ts) <= 3600000000 AND p.price > 0
                    AND CAST(abs(p.price - q.quote) AS DECIMAL(28, 8)) * 100 < CAST(p.price AS DECIMAL(28, 8)) * 1.00005, false) AS confirmed
    FROM p ASOF LEFT JOIN q ON p.symbol = q.symbol AND p."timestamp" >= q.ts
    LEFT JOIN symbol_dim d ON p.symbol = d.symbol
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
                       AND (r.L IS NULL OR x.confirmed OR abs(x.u - r.L) * 10000 <= r.L * x.t4)
                     ORDER BY x.id LIMIT 1), r.L)
    FROM rec r JOIN n ON r.symbol = n.symbol
    WHERE r.k < n.kmax
), j AS (
    SELECT k.*, rec.L,
           CASE WHEN k.u <= 0 THEN 'PRICE_ZERO_OR_NEGATIVE'
                WHEN rec.L IS NULL OR abs(k.u - rec.L) * 10000 <= rec.L * k.t4 THEN 'ACCEPTED'
                WHEN k.confirmed THEN 'CONFIRMED_MOVE'
                WHEN k.u < rec.L THEN 'PRICE_DROP_ANOMALY'
                ELSE 'PRICE_SPIKE_ANOMALY' END AS verdict
    FROM k JOIN rec ON rec.symbol = k.symbol AND rec.k = k.k - 1
)
SELECT id, symbol, timezone('UTC', "timestamp") AS "timestamp", price, verdict,
       CASE WHEN verdict NOT IN ('ACCEPTED', 'CONFIRMED_MOVE') THEN 'rejected'
            WHEN id = min(id) FILTER (verdict IN ('ACCEPTED', 'CONFIRMED_MOVE')) OVER (PARTITION BY symbol, k) THEN 'kept'
            ELSE 'duplicate' END AS action,
       CAST(CAST(L AS DECIMAL(38, 0)) * 0.00000001 AS DECIMAL(18, 8)) AS baseline_price
FROM j
