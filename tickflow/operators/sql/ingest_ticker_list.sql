-- Tracked ticks of delivered primary ticker lists, one row per (poll_id, position), parsed with
-- DuckDB's own JSON functions. A poll delivered more than once counts as its first delivery. A poll yields nothing when its body is not an array of objects,
-- an element has no symbol, or a tracked pair's price is not a decimal number.
WITH d AS (
    SELECT poll_id, fetched_at, body,
           row_number() OVER (PARTITION BY poll_id ORDER BY landed_at, fetched_at) AS delivery
    FROM landed_polls
    WHERE source = 'binance' AND endpoint = 'ticker_list' AND NOT timed_out AND http_status = 200
), p AS (
    SELECT poll_id, fetched_at, body FROM d
    WHERE delivery = 1 AND json_valid(body) AND json_type(body) = 'ARRAY'
), i AS (
    SELECT poll_id, fetched_at, body, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i FROM p
), e AS (
    SELECT poll_id, fetched_at, CAST(i AS INTEGER) AS position, json_extract(body, '$[' || i || ']') AS el FROM i
), f AS (
    SELECT poll_id, fetched_at, position, json_type(el) = 'OBJECT' AS is_obj,
           json_extract_string(el, '$.symbol') AS symbol, json_extract_string(el, '$.price') AS price_text
    FROM e
), g AS (
    SELECT f.*, TRY_CAST(price_text AS DECIMAL(18, 8)) AS price,
           symbol IN (SELECT symbol FROM symbol_dim WHERE tracked) AS is_tracked
    FROM f
), bad AS (
    SELECT poll_id FROM g
    GROUP BY poll_id
    HAVING NOT bool_and(is_obj AND symbol IS NOT NULL) OR bool_or(is_tracked AND price IS NULL)
)
SELECT poll_id, position, symbol, price_text, price, timezone('UTC', fetched_at) AS "timestamp",
       'binance' AS source
FROM g
WHERE is_tracked AND poll_id NOT IN (SELECT poll_id FROM bad)
