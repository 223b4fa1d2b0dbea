-- Pearson r between every ordered pair of weeks of the month, per series.
WITH w AS (
  SELECT series_id, observation_date, value FROM weekly_claims
  QUALIFY row_number() OVER (PARTITION BY series_id, observation_date ORDER BY released_on DESC) = 1),
p AS (
  SELECT series_id, year(observation_date) AS y, month(observation_date) AS m,
         (day(observation_date) - 1) // 7 + 1 AS wk, avg(value) AS v
  FROM w GROUP BY ALL),
pairs AS (
  SELECT a.series_id, a.wk AS week_a, b.wk AS week_b, a.v AS x, b.v AS y
  FROM p a JOIN p b ON a.series_id = b.series_id AND a.y = b.y AND a.m = b.m
  WHERE a.v IS NOT NULL AND b.v IS NOT NULL),
weeks AS (SELECT DISTINCT series_id FROM p),
grid AS (SELECT series_id, a AS week_a, b AS week_b FROM weeks, range(1, 6) t1(a), range(1, 6) t2(b))
SELECT g.series_id, g.week_a::INT AS week_a, g.week_b::INT AS week_b, coalesce(count(x), 0) AS n,
  CASE WHEN count(x) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0
       THEN CASE WHEN g.week_a = g.week_b THEN 1.0 ELSE corr(x, y) END END AS r
FROM grid g LEFT JOIN pairs p ON p.series_id = g.series_id AND p.week_a = g.week_a AND p.week_b = g.week_b
GROUP BY g.series_id, g.week_a, g.week_b
