-- Recency (max days), frequency (median items), monetary (sum of amounts) per customer.
WITH tx AS (
  SELECT DISTINCT ON (transaction_id) *,
         date_diff('microsecond', TIMESTAMP '2024-12-31 00:00:00', transaction_date) / 86400000000.0 AS days
  FROM grocery_runs)
SELECT customer_id, max(days) AS recency, quantile_cont(number_items::DOUBLE, 0.5) AS frequency,
       coalesce(sum(transaction_amount), 0.0) AS monetary, count(*) AS n_transactions
FROM tx GROUP BY customer_id
