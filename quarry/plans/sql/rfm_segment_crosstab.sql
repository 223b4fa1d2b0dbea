-- Row percentages of one RFM score against another over the grid of observed scores.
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
  SELECT
    CASE WHEN recency IS NULL THEN 0 ELSE 1 + (recency > r[1])::INT + (recency > r[2])::INT + (recency > r[3])::INT + (recency > r[4])::INT END AS "R",
    CASE WHEN frequency IS NULL THEN 0 ELSE 1 + (frequency > f[1])::INT + (frequency > f[2])::INT + (frequency > f[3])::INT + (frequency > f[4])::INT END AS "F",
    CASE WHEN monetary IS NULL THEN 0 ELSE 1 + (monetary > mo[1])::INT + (monetary > mo[2])::INT + (monetary > mo[3])::INT + (monetary > mo[4])::INT END AS "M"
  FROM m, c),
l AS (SELECT row_metric, col_metric,
             CASE row_metric WHEN 'R' THEN "R" WHEN 'F' THEN "F" ELSE "M" END AS row_score,
             CASE col_metric WHEN 'R' THEN "R" WHEN 'F' THEN "F" ELSE "M" END AS col_score
      FROM s, (VALUES ('R'), ('F'), ('M')) a(row_metric), (VALUES ('R'), ('F'), ('M')) b(col_metric)
      WHERE row_metric <> col_metric),
lv AS (SELECT DISTINCT 'R' AS metric, "R" AS score FROM s UNION SELECT DISTINCT 'F', "F" FROM s
       UNION SELECT DISTINCT 'M', "M" FROM s),
grid AS (SELECT a.metric AS row_metric, b.metric AS col_metric, a.score AS row_score, b.score AS col_score
         FROM lv a JOIN lv b ON a.metric <> b.metric),
cnt AS (SELECT row_metric, col_metric, row_score, col_score, count(*) AS n FROM l GROUP BY ALL),
full_ AS (SELECT g.*, coalesce(cnt.n, 0) AS n FROM grid g LEFT JOIN cnt USING (row_metric, col_metric, row_score, col_score))
SELECT row_metric, col_metric, row_score::INT AS row_score, col_score::INT AS col_score, n,
       100.0 * n / sum(n) OVER (PARTITION BY row_metric, col_metric, row_score) AS pct
FROM full_
