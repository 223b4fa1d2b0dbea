-- Min-max scaling of each RFM metric to 0-100 over all customers.
WITH tx AS (
  SELECT DISTINCT ON (transaction_id) *,
         date_diff('microsecond', TIMESTAMP '2024-12-31 00:00:00', transaction_date) / 86400000000.0 AS days
  FROM grocery_runs),
m AS (
  SELECT customer_id, max(days) AS recency, quantile_cont(number_items::DOUBLE, 0.5) AS frequency,
         coalesce(sum(transaction_amount), 0.0) AS monetary
  FROM tx GROUP BY customer_id)
SELECT customer_id,
  CASE WHEN max(recency) OVER () > min(recency) OVER ()
       THEN (recency - min(recency) OVER ()) / (max(recency) OVER () - min(recency) OVER ()) * 100 END AS recency,
  CASE WHEN max(frequency) OVER () > min(frequency) OVER ()
       THEN (frequency - min(frequency) OVER ()) / (max(frequency) OVER () - min(frequency) OVER ()) * 100 END AS frequency,
  CASE WHEN max(monetary) OVER () > min(monetary) OVER ()
       THEN (monetary - min(monetary) OVER ()) / (max(monetary) OVER () - min(monetary) OVER ()) * 100 END AS monetary
FROM m
