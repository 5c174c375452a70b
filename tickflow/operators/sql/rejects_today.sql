-- Rejects written strictly after UTC midnight of the day of as_of (the newest stored primary tick time).
WITH a AS (SELECT CAST(CAST(timezone('UTC', max("timestamp")) AS DATE) AS TIMESTAMP) AS midnight FROM price_ticks)
SELECT id, symbol, price, reject_reason, timezone('UTC', created_at) AS created_at
FROM quality_rejects, a
WHERE timezone('UTC', created_at) > a.midnight
