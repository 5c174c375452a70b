-- Distinct stored ticks per tracked pair, UTC day and feed.
WITH t AS (
    SELECT DISTINCT id, symbol, "timestamp", 1 AS p FROM price_ticks
    UNION ALL
    SELECT DISTINCT id, symbol, "timestamp", 0 AS p FROM secondary_ticks
)
SELECT t.symbol, CAST(timezone('UTC', "timestamp") AS DATE) AS date,
       count(*) FILTER (WHERE p = 1) AS primary_ticks, count(*) FILTER (WHERE p = 0) AS secondary_ticks,
       count(*) FILTER (WHERE p = 1) > 0 AND count(*) FILTER (WHERE p = 0) > 0 AS both_sources
FROM t JOIN symbol_dim d ON t.symbol = d.symbol AND d.tracked
GROUP BY 1, 2
