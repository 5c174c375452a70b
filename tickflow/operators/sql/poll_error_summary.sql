-- Poll outcomes per source, endpoint and UTC hour of the first delivery's fetch time.
WITH c AS ({{classify_poll_errors}}),
d AS (
    SELECT poll_id, fetched_at FROM (
        SELECT poll_id, fetched_at, row_number() OVER (PARTITION BY poll_id ORDER BY landed_at, fetched_at) AS k
        FROM landed_polls) WHERE k = 1
)
SELECT c.source, c.endpoint, date_trunc('hour', timezone('UTC', d.fetched_at)) AS hour,
       count(*) AS polls,
       count(*) FILTER (WHERE error_class = 'OK') AS ok,
       count(*) FILTER (WHERE error_class = 'API_TIMEOUT') AS timeouts,
       count(*) FILTER (WHERE starts_with(error_class, 'HTTP_')) AS http_errors,
       count(*) FILTER (WHERE error_class = 'ERROR') AS parse_errors,
       count(*) FILTER (WHERE error_class = 'HTTP_429') AS rate_limited
FROM c JOIN d ON c.poll_id = d.poll_id
GROUP BY 1, 2, 3
