-- Tracked ticks of each primary ticker list judged against the newest stored primary price of their
-- pair (frozen), in integer units so the inclusive band is compared exactly.
WITH t AS ({{ingest_ticker_list}}),
l AS ({{latest_per_symbol}}),
j AS (
    SELECT t.poll_id, t.position, t.symbol, t.price, l.price AS last_price,
           COALESCE(d.threshold, 0.15) AS thr,
           CAST(CAST(t.price AS DECIMAL(28, 8)) * 100000000 AS HUGEINT) AS u,
           CAST(CAST(l.price AS DECIMAL(28, 8)) * 100000000 AS HUGEINT) AS lu,
           CAST(COALESCE(d.threshold, 0.15) * 10000 AS HUGEINT) AS t4
    FROM t LEFT JOIN l ON t.symbol = l.symbol LEFT JOIN symbol_dim d ON t.symbol = d.symbol
)
SELECT poll_id, position, symbol, price,
       CASE WHEN u <= 0 THEN 'PRICE_ZERO_OR_NEGATIVE'
            WHEN lu IS NULL THEN 'ACCEPTED'
            WHEN u * 10000 < lu * (10000 - t4) THEN 'PRICE_DROP_ANOMALY'
            WHEN u * 10000 > lu * (10000 + t4) THEN 'PRICE_SPIKE_ANOMALY'
            ELSE 'ACCEPTED' END AS verdict,
       CASE WHEN u > 0 AND lu IS NOT NULL THEN CAST(round(last_price - last_price * thr, 8) AS DECIMAL(18, 8)) END
           AS expected_range_min,
       CASE WHEN u > 0 AND lu IS NOT NULL THEN CAST(round(last_price + last_price * thr, 8) AS DECIMAL(18, 8)) END
           AS expected_range_max
FROM j
