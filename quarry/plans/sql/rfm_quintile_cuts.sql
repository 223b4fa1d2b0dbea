-- Describe recency, frequency and monetary over customers with 20/40/60/80% cuts.
WITH tx AS (
  SELECT DISTINCT ON (transaction_id) *,
         date_diff('microsecond', TIMESTAMP '2024-12-31 00:00:00', transaction_date) / 86400000000.0 AS days
  FROM grocery_runs),
m AS (
  SELECT customer_id, max(days) AS recency, quantile_cont(number_items::DOUBLE, 0.5) AS frequency,
         coalesce(sum(transaction_amount), 0.0) AS monetary
  FROM tx GROUP BY customer_id),
l AS (
  SELECT 'Recency' AS metric, recency AS v FROM m
  UNION ALL SELECT 'Frequency', frequency FROM m
  UNION ALL SELECT 'Monetary', monetary FROM m)
SELECT metric, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.2) AS p20, quantile_cont(v, 0.4) AS p40, quantile_cont(v, 0.6) AS p60,
       quantile_cont(v, 0.8) AS p80, max(v) AS max
FROM l GROUP BY metric
