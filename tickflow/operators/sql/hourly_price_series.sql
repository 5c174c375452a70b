-- The price in force at every full hour of each tracked pair, by as-of joins over the ticks themselves.
WITH t AS (
    SELECT symbol, "timestamp", price, id, 'binance' AS feed FROM price_ticks
    WHERE price > 0 AND symbol IN (SELECT symbol FROM symbol_dim WHERE tracked)
    UNION ALL
    SELECT symbol, "timestamp", price, id, 'coingecko' FROM secondary_ticks
    WHERE price > 0 AND symbol IN (SELECT symbol FROM symbol_dim WHERE tracked)
), u AS (  -- one tick for each feed, pair and time
    SELECT feed, symbol, "timestamp", arg_min(price, id) AS price FROM t GROUP BY ALL
), p AS (SELECT * FROM u WHERE feed = 'binance'),
s AS (SELECT * FROM u WHERE feed = 'coingecko'),
span AS (
    SELECT symbol, (min(epoch_us("timestamp")) + 3599999999) // 3600000000 AS a, (SELECT max(epoch_us("timestamp")) // 3600000000 FROM t) AS b
    FROM t GROUP BY symbol
), h AS (
    SELECT symbol, make_timestamptz(3600000000 * unnest(generate_series(a, b))) AS hour FROM span WHERE a <= b
), j AS (
    SELECT h.symbol, h.hour, p."timestamp" AS pt, p.price AS pp, s."timestamp" AS st, s.price AS sp
    FROM h ASOF LEFT JOIN p ON h.symbol = p.symbol AND h.hour >= p."timestamp"
           ASOF LEFT JOIN s ON h.symbol = s.symbol AND h.hour >= s."timestamp"
), k AS (
    SELECT *, COALESCE(hour - pt <= INTERVAL 1 HOUR, false) OR st IS NULL OR COALESCE(pt >= st, false) AS first_feed FROM j
)
SELECT symbol, hour, CASE WHEN first_feed THEN pp ELSE sp END AS price, CASE WHEN first_feed THEN pt ELSE st END AS price_ts,
       CASE WHEN first_feed THEN 'binance' ELSE 'coingecko' END AS source,
       hour - CASE WHEN first_feed THEN pt ELSE st END > INTERVAL 1 HOUR AS stale
FROM k
