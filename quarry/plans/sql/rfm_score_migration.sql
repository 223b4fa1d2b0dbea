-- Customers by their scores before and from 2025-07-01; 0 without transactions.
WITH tx AS (
  SELECT DISTINCT ON (transaction_id) *, transaction_date >= TIMESTAMP '2025-07-01' AS later,
         date_diff('microsecond', TIMESTAMP '2024-12-31 00:00:00', transaction_date) / 86400000000.0 AS days
  FROM grocery_runs),
m AS (
  SELECT later, customer_id, max(days)::DOUBLE AS r, quantile_cont(number_items::DOUBLE, 0.5) AS f,
         coalesce(sum(transaction_amount), 0.0) AS m
  FROM tx WHERE later IS NOT NULL GROUP BY ALL),
v AS (SELECT * FROM m UNPIVOT INCLUDE NULLS (v FOR metric IN (r, f, m))),
c AS (SELECT later, metric, quantile_cont(v, [0.2, 0.4, 0.6, 0.8]) AS cuts FROM v GROUP BY ALL),
s AS (
  SELECT customer_id, upper(metric) AS metric, later,
         CASE WHEN v IS NULL THEN 0 ELSE 1 + len(list_filter(cuts, lambda x: x < v)) END AS score
  FROM v JOIN c USING (later, metric)),
b AS (
  SELECT customer_id, metric, coalesce(max(score) FILTER (NOT later), 0) AS from_score,
         coalesce(max(score) FILTER (later), 0) AS to_score
  FROM s GROUP BY ALL)
SELECT metric, from_score, to_score, count(*) AS n,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY metric, from_score) AS pct
FROM b GROUP BY metric, from_score, to_score
