-- The newest successful primary ticker list (greatest fetch time, then greatest id) routed into
-- inserted, skipped and rejected ticks against frozen stored baselines.
WITH landed_polls AS (SELECT * FROM main.landed_polls WHERE source = 'binance' AND endpoint = 'ticker_list'),
c AS ({{classify_poll_errors}}),
d AS (
    SELECT poll_id, fetched_at FROM (
        SELECT poll_id, fetched_at, row_number() OVER (PARTITION BY poll_id ORDER BY landed_at, fetched_at) AS k
        FROM landed_polls) WHERE k = 1
), pick AS (
    SELECT arg_max(c.poll_id, (epoch_us(d.fetched_at), c.poll_id)) AS poll_id
    FROM c JOIN d ON c.poll_id = d.poll_id
    WHERE c.error_class = 'OK' AND c.source = 'binance' AND c.endpoint = 'ticker_list'
), v AS ({{validate_snapshot}}),
t AS ({{ingest_ticker_list}}),
l AS ({{latest_per_symbol}}),
j AS (
    SELECT v.poll_id, v.position, v.symbol, v.price, v.verdict, l.price AS last_price, t."timestamp"
    FROM v JOIN pick ON v.poll_id = pick.poll_id
    JOIN t ON t.poll_id = v.poll_id AND t.position = v.position
    LEFT JOIN l ON l.symbol = v.symbol
), a AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY position) AS n FROM j WHERE verdict = 'ACCEPTED'
)
SELECT poll_id, position, symbol, price, verdict,
       CASE WHEN n = 1 AND NOT EXISTS (SELECT 1 FROM price_ticks p
                                       WHERE p.symbol = a.symbol AND timezone('UTC', p."timestamp") = a."timestamp")
            THEN 'inserted' ELSE 'skipped' END AS outcome, last_price
FROM a
UNION ALL
SELECT poll_id, position, symbol, price, verdict, 'rejected', last_price FROM j WHERE verdict <> 'ACCEPTED'
