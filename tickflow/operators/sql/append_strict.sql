-- The tracked keyed-quote ticks as one all-or-nothing batch against the secondary table.
WITH q AS ({{ingest_keyed_quotes}}),
b AS (SELECT q.* FROM q JOIN symbol_dim s ON s.symbol = q.symbol AND s.tracked),
f AS (
    SELECT *, count(*) OVER (PARTITION BY symbol, "timestamp") > 1
              OR EXISTS (SELECT 1 FROM secondary_ticks t
                         WHERE t.symbol = b.symbol AND timezone('UTC', t."timestamp") = b."timestamp") AS dup
    FROM b
), c AS (SELECT count(*) AS batch_rows, count(*) FILTER (WHERE dup) AS duplicate_keys FROM f)
SELECT batch_rows, duplicate_keys, CASE WHEN duplicate_keys = 0 THEN batch_rows ELSE 0 END AS appended,
       duplicate_keys > 0 AS failed
FROM c
