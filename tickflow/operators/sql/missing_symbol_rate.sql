-- Per tracked pair and UTC day of fetch: the share of successful primary ticker lists that lacked it.
WITH landed_polls AS (SELECT * FROM main.landed_polls WHERE source = 'binance' AND endpoint = 'ticker_list'),
m AS ({{missing_symbols}}),
c AS ({{classify_poll_errors}}),
d AS (
    SELECT poll_id, fetched_at FROM (
        SELECT poll_id, fetched_at, row_number() OVER (PARTITION BY poll_id ORDER BY landed_at, fetched_at) AS k
        FROM landed_polls) WHERE k = 1
), ok AS (
    SELECT c.poll_id, CAST(timezone('UTC', d.fetched_at) AS DATE) AS date
    FROM c JOIN d ON c.poll_id = d.poll_id
    WHERE c.error_class = 'OK' AND c.source = 'binance' AND c.endpoint = 'ticker_list'
), grid AS (
    SELECT t.symbol, ok.date, ok.poll_id FROM ok, (SELECT symbol FROM symbol_dim WHERE tracked) t
)
SELECT g.symbol, g.date, count(*) AS polls, count(m.poll_id) AS missing,
       count(m.poll_id) / count(*) AS missing_share
FROM grid g LEFT JOIN m ON m.poll_id = g.poll_id AND m.symbol = g.symbol
GROUP BY g.symbol, g.date
