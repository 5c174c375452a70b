-- Newest stored primary row per pair: greatest timestamp, ties to the smallest id.
SELECT symbol, arg_max(price, (epoch_us("timestamp"), -id)) AS price,
       timezone('UTC', max("timestamp")) AS "timestamp"
FROM price_ticks GROUP BY symbol
