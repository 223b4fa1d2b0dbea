-- Pearson chi-square and Cramer's V of each student predictor against the target.
WITH l AS (UNPIVOT (SELECT * EXCLUDE (student_id) FROM student_records)
           ON COLUMNS(* EXCLUDE (target)) INTO NAME predictor VALUE level),
lv AS (SELECT DISTINCT predictor, level FROM l),
tg AS (SELECT DISTINCT predictor, target FROM l),
cells AS (SELECT predictor, level, target, count(*) AS o FROM l GROUP BY ALL),
rows_ AS (SELECT predictor, level, count(*) AS rn FROM l GROUP BY ALL),
cols_ AS (SELECT predictor, target, count(*) AS cn FROM l GROUP BY ALL),
tot AS (SELECT predictor, count(*) AS n, count(DISTINCT level) AS r, count(DISTINCT target) AS c FROM l GROUP BY ALL),
grid AS (
  SELECT lv.predictor, coalesce(cells.o, 0) AS o, rows_.rn * cols_.cn / tot.n AS e
  FROM lv JOIN tg USING (predictor)
  LEFT JOIN cells ON cells.predictor = lv.predictor AND cells.level = lv.level AND cells.target = tg.target
  JOIN rows_ ON rows_.predictor = lv.predictor AND rows_.level = lv.level
  JOIN cols_ ON cols_.predictor = lv.predictor AND cols_.target = tg.target
  JOIN tot ON tot.predictor = lv.predictor)
SELECT g.predictor, tot.r::INT AS levels, sum((o - e) ^ 2 / e) AS chi2,
       CASE WHEN least(tot.r, tot.c) > 1 THEN sqrt(sum((o - e) ^ 2 / e) / (tot.n * (least(tot.r, tot.c) - 1))) END AS v
FROM grid g JOIN tot USING (predictor) GROUP BY g.predictor, tot.r, tot.c, tot.n
