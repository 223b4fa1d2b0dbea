-- Intercept-only multinomial model of the student target, most frequent class as baseline.
WITH c AS (SELECT target, count(*) AS n FROM student_records GROUP BY target),
b AS (SELECT target AS baseline, n AS nb FROM c ORDER BY n DESC, target LIMIT 1),
t AS (SELECT sum(n) AS tot, sum(n * ln(n / (SELECT sum(n) FROM c))) AS loglik, (count(*) - 1)::INT AS df FROM c)
SELECT target, baseline, ln(n / nb) AS intercept, loglik, df FROM c, b, t WHERE target <> baseline
