-- Pairs whose newest secondary quote is more than an hour older than their newest primary tick.
WITH p AS (
    SELECT symbol, max("timestamp") AS ts FROM price_ticks WHERE COALESCE(source, 'binance') = 'binance' GROUP BY symbol
), s AS (
    SELECT symbol, max("timestamp") AS ts FROM secondary_ticks GROUP BY symbol
)
SELECT p.symbol, timezone('UTC', p.ts) AS primary_ts, timezone('UTC', s.ts) AS secondary_ts,
       (epoch_us(p.ts) - epoch_us(s.ts)) // 1000 AS lag_ms
FROM p JOIN s ON p.symbol = s.symbol
WHERE epoch_us(p.ts) - epoch_us(s.ts) > 3600000000
