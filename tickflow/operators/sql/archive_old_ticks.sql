-- All primary ticks; those stored over 30 days before the newest have a month, but for each pair's latest.
WITH latest AS (
    SELECT symbol, arg_max(id, (epoch_us("timestamp"), -id)) AS id FROM price_ticks GROUP BY symbol
)
SELECT t.id, t.symbol, t.price, timezone('UTC', t."timestamp") AS "timestamp",
       timezone('UTC', t.created_at) AS created_at, t.source,
       CASE WHEN epoch_us(t.created_at) < (SELECT max(epoch_us(created_at)) FROM price_ticks) - 30 * 86400000000
                 AND l.id IS NULL
            THEN CAST(date_trunc('month', timezone('UTC', t."timestamp")) AS DATE) END AS archive_month
FROM price_ticks t LEFT JOIN latest l ON t.symbol = l.symbol AND t.id = l.id
