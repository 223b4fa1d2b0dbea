-- Intercept-only multinomial logit from category counts with baseline II.
WITH t AS (SELECT sum(count) AS n FROM label_counts),
b AS (SELECT count AS nb FROM label_counts WHERE target_category = 'II'),
ll AS (SELECT sum(count * ln(count / t.n)) AS loglik, (count(*) - 1)::INT AS df FROM label_counts, t)
SELECT target_category, ln(count / b.nb) AS intercept, ll.loglik, ll.df
FROM label_counts, b, ll WHERE target_category <> 'II'
