-- Per pair, the newest tick over the stored table and the ticks just inserted; on equal times the
-- stored tick wins, then the smallest position.
WITH i AS ({{insert_if_absent}}),
l AS ({{latest_per_symbol}}),
c AS (
    SELECT symbol, price, "timestamp", 0 AS src, 0 AS position FROM l
    UNION ALL
    SELECT symbol, price, "timestamp", 1, position FROM i WHERE outcome = 'inserted'
)
SELECT symbol, arg_max(price, (epoch_us("timestamp"), -src, -position)) AS price, max("timestamp") AS "timestamp"
FROM c GROUP BY symbol
