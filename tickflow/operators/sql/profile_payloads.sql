-- Per delivered ticker list (first delivery) whose body is a JSON array: entry count, first five
-- symbols and first three price texts, as written.
WITH d AS (
    SELECT poll_id, CASE WHEN json_valid(body) THEN body END AS jbody,
           row_number() OVER (PARTITION BY poll_id ORDER BY landed_at, fetched_at) AS k
    FROM landed_polls
    WHERE endpoint = 'ticker_list' AND NOT timed_out AND http_status = 200
), a AS (SELECT poll_id, jbody, CAST(json_array_length(jbody) AS INTEGER) AS n FROM d
         WHERE k = 1 AND json_type(jbody) = 'ARRAY')
SELECT poll_id, n AS n_entries,
       list_transform(range(least(n, 5)), lambda i: json_extract_string(jbody, '$[' || i || '].symbol')) AS first_symbols,
       list_transform(range(least(n, 3)), lambda i: json_extract_string(jbody, '$[' || i || '].price')) AS first_prices
FROM a
