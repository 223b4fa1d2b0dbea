-- Quintile scores per customer and the sizes of the score groups it falls in.
WITH tx AS (
  SELECT DISTINCT ON (transaction_id) *,
         date_diff('microsecond', TIMESTAMP '2024-12-31 00:00:00', transaction_date) / 86400000000.0 AS days
  FROM grocery_runs),
m AS (
  SELECT customer_id, max(days) AS recency, quantile_cont(number_items::DOUBLE, 0.5) AS frequency,
         coalesce(sum(transaction_amount), 0.0) AS monetary
  FROM tx GROUP BY customer_id),
c AS (
  SELECT quantile_cont(recency, [0.2, 0.4, 0.6, 0.8]) AS r,
         quantile_cont(frequency, [0.2, 0.4, 0.6, 0.8]) AS f,
         quantile_cont(monetary, [0.2, 0.4, 0.6, 0.8]) AS mo FROM m),
s AS (
  SELECT customer_id,
    CASE WHEN recency IS NULL THEN 0 ELSE 1 + (recency > r[1])::INT + (recency > r[2])::INT + (recency > r[3])::INT + (recency > r[4])::INT END AS r_score,
    CASE WHEN frequency IS NULL THEN 0 ELSE 1 + (frequency > f[1])::INT + (frequency > f[2])::INT + (frequency > f[3])::INT + (frequency > f[4])::INT END AS f_score,
    CASE WHEN monetary IS NULL THEN 0 ELSE 1 + (monetary > mo[1])::INT + (monetary > mo[2])::INT + (monetary > mo[3])::INT + (monetary > mo[4])::INT END AS m_score
  FROM m, c)
SELECT customer_id, r_score, f_score, m_score,
       concat_ws('-', r_score, f_score, m_score) AS segment,
       count(*) OVER (PARTITION BY r_score) AS r_size,
       count(*) OVER (PARTITION BY f_score) AS f_size,
       count(*) OVER (PARTITION BY m_score) AS m_size,
       count(*) OVER (PARTITION BY r_score, f_score, m_score) AS segment_size
FROM s
