-- Failure class, logged message and latency of every poll (its first delivery), with the body
-- checked by DuckDB's own JSON functions against the shape its endpoint promises.
WITH d AS (
    SELECT *, row_number() OVER (PARTITION BY poll_id ORDER BY landed_at, fetched_at) AS delivery
    FROM landed_polls
), p AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS jbody FROM d WHERE delivery = 1
),
tracked AS (SELECT symbol, provider_id FROM symbol_dim WHERE tracked),
lists AS (
    SELECT poll_id, jbody, unnest(range(CAST(COALESCE(json_array_length(jbody), 0) AS BIGINT))) AS i
    FROM p WHERE endpoint = 'ticker_list' AND json_type(jbody) = 'ARRAY'
), elements AS (
    SELECT poll_id, json_extract(jbody, '$[' || i || ']') AS el FROM lists
), list_checks AS (
    SELECT poll_id,
           bool_and(json_type(el) IN ('OBJECT', 'NULL')) AS all_objects,
           bool_and(json_type(el) = 'OBJECT' AND json_extract_string(el, '$.symbol') IS NOT NULL) AS all_symbols,
           bool_or(json_extract_string(el, '$.symbol') IN (SELECT symbol FROM tracked)
                   AND TRY_CAST(json_extract_string(el, '$.price') AS DECIMAL(18, 8)) IS NULL) AS tracked_bad_price
    FROM elements GROUP BY poll_id
), quote_checks AS (
    SELECT p.poll_id,
           bool_or(json_extract(p.jbody, '$."' || t.provider_id || '"') IS NOT NULL
                   AND COALESCE(json_type(json_extract(p.jbody, '$."' || t.provider_id || '".usd')), 'NULL')
                       NOT IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')) AS tracked_no_usd
    FROM p, tracked t
    WHERE p.endpoint = 'keyed_quotes' AND t.provider_id IS NOT NULL
      AND json_type(p.jbody) = 'OBJECT'
    GROUP BY p.poll_id
), problems AS (
    SELECT p.*,
           CASE p.endpoint
               WHEN 'ticker_list' THEN
                   CASE WHEN NOT COALESCE(json_type(p.jbody) = 'ARRAY', false)
                             OR NOT COALESCE(l.all_objects, true) THEN 'body is not a JSON array of objects'
                        WHEN NOT COALESCE(l.all_symbols, true) THEN 'an entry has no symbol'
                        WHEN COALESCE(l.tracked_bad_price, false) THEN 'a tracked pair has no decimal price' END
               WHEN 'ticker_single' THEN
                   CASE WHEN NOT COALESCE(json_type(p.jbody) = 'OBJECT', false)
                            THEN 'body is not a JSON object'
                        WHEN json_extract_string(p.jbody, '$.symbol') IS NULL THEN 'no symbol'
                        WHEN TRY_CAST(json_extract_string(p.jbody, '$.price') AS DECIMAL(18, 8)) IS NULL
                            THEN 'no decimal price' END
               WHEN 'keyed_quotes' THEN
                   CASE WHEN NOT COALESCE(json_type(p.jbody) = 'OBJECT', false)
                            THEN 'body is not a JSON object'
                        WHEN COALESCE(q.tracked_no_usd, false) THEN 'a tracked pair has no usd number' END
               ELSE 'unknown endpoint' END AS problem
    FROM p LEFT JOIN list_checks l ON p.poll_id = l.poll_id LEFT JOIN quote_checks q ON p.poll_id = q.poll_id
), c AS (
    SELECT *,
           CASE WHEN timed_out THEN 'API_TIMEOUT'
                WHEN http_status IS NULL OR http_status NOT BETWEEN 200 AND 299
                    THEN 'HTTP_' || COALESCE(CAST(http_status AS VARCHAR), 'NONE')
                WHEN problem IS NOT NULL THEN 'ERROR'
                ELSE 'OK' END AS error_class
    FROM problems
)
SELECT poll_id, source, endpoint, error_class,
       CASE WHEN error_class = 'OK' THEN NULL WHEN error_class = 'ERROR' THEN 'ERROR_' || problem
            ELSE error_class END AS error_message,
       CASE WHEN error_class = 'OK'
            THEN CAST(trunc((epoch_us(fetched_at) - epoch_us(requested_at)) / 1000) AS BIGINT)
            ELSE 0 END AS latency_ms
FROM c
