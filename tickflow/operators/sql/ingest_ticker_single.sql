-- One tick per delivered single-ticker poll (first delivery) whose body holds a symbol and a decimal price.
WITH d AS (
    SELECT poll_id, source, fetched_at, CASE WHEN json_valid(body) THEN body END AS jbody,
           row_number() OVER (PARTITION BY poll_id ORDER BY landed_at, fetched_at) AS k
    FROM landed_polls
    WHERE endpoint = 'ticker_single' AND NOT timed_out AND http_status = 200
), t AS (
    SELECT poll_id, source, fetched_at, json_extract_string(jbody, '$.symbol') AS symbol,
           TRY_CAST(json_extract_string(jbody, '$.price') AS DECIMAL(18, 8)) AS price
    FROM d WHERE k = 1 AND json_type(jbody) = 'OBJECT'
)
SELECT poll_id, symbol, price, timezone('UTC', fetched_at) AS "timestamp", source
FROM t WHERE symbol IS NOT NULL AND price IS NOT NULL
