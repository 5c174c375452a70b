-- Rejects per pair, UTC day of writing and reason.
SELECT symbol, CAST(timezone('UTC', created_at) AS DATE) AS date, reject_reason, count(*) AS rejects,
       min(price) AS min_price, max(price) AS max_price
FROM quality_rejects GROUP BY 1, 2, 3
