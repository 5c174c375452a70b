WITH c AS ({{daily_ohlc}}),
j AS (
    SELECT COALESCE(b.symbol, c.symbol) AS symbol, COALESCE(b.date, c.date) AS date, b.id, c.symbol IS NULL AS orphan, b.symbol IS NULL AS missing,
           list_filter([CASE WHEN b.open_price <> c.open_price THEN 'open_price' END, CASE WHEN b.high_price <> c.high_price THEN 'high_price' END,
                        CASE WHEN b.low_price <> c.low_price THEN 'low_price' END, CASE WHEN b.close_price <> c.close_price THEN 'close_price' END,
                        CASE WHEN b.avg_price <> c.avg_price THEN 'avg_price' END, CASE WHEN b.record_count <> c.record_count THEN 'record_count' END,
                        CASE WHEN list_sort(list_distinct(b.sources)) <> c.sources THEN 'sources' END], lambda x: x IS NOT NULL) AS d
    FROM daily_bars b FULL JOIN c ON b.symbol = c.symbol AND b.date = c.date
)
SELECT symbol, date, id, CASE WHEN missing THEN 'MISSING' WHEN orphan THEN 'ORPHAN' WHEN len(d) = 0 THEN 'MATCH' ELSE 'STALE' END AS status,
       CASE WHEN NOT missing AND NOT orphan THEN d END AS differs
FROM j
