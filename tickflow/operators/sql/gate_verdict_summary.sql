-- Verdict and outcome counts per pair and UTC day of the replayed history.
WITH h AS ({{validate_history}})
SELECT symbol, CAST("timestamp" AS DATE) AS date, count(*) AS ticks,
       count(*) FILTER (WHERE verdict = 'ACCEPTED') AS accepted,
       count(*) FILTER (WHERE verdict = 'PRICE_DROP_ANOMALY') AS drops,
       count(*) FILTER (WHERE verdict = 'PRICE_SPIKE_ANOMALY') AS spikes,
       count(*) FILTER (WHERE verdict = 'PRICE_ZERO_OR_NEGATIVE') AS non_positive,
       count(*) FILTER (WHERE outcome = 'inserted') AS inserted,
       count(*) FILTER (WHERE outcome = 'skipped') AS skipped
FROM h GROUP BY 1, 2
