-- Cramer's V between each binned heart predictor and the follow-up label.
WITH b AS (
  SELECT
    CASE WHEN age IS NULL OR age <= 0 THEN NULL WHEN age <= 67.5 THEN 0 WHEN age <= 72.5 THEN 1 WHEN age <= 85.5 THEN 2 ELSE 3 END AS age,
    CASE WHEN bmi IS NULL OR bmi <= 0 THEN NULL WHEN bmi <= 23.2982 THEN 0 WHEN bmi <= 24.2238 THEN 1 WHEN bmi <= 28.5612 THEN 2 ELSE 3 END AS bmi,
    CASE WHEN diasbp IS NULL OR diasbp <= 0 THEN NULL WHEN diasbp <= 60.5 THEN 0 WHEN diasbp <= 76.5 THEN 1 WHEN diasbp <= 97.5 THEN 2 ELSE 3 END AS diasbp,
    CASE WHEN hr IS NULL OR hr <= 0 THEN NULL WHEN hr <= 67.5 THEN 0 WHEN hr <= 83.5 THEN 1 WHEN hr <= 102.5 THEN 2 ELSE 3 END AS hr,
    CASE WHEN sysbp IS NULL OR sysbp <= 0 THEN NULL WHEN sysbp <= 106.5 THEN 0 WHEN sysbp <= 136.5 THEN 1 WHEN sysbp <= 185.0 THEN 2 ELSE 3 END AS sysbp,
    afb, av3, chf, cvd, gender, miord, mitype, sho,
    CASE WHEN lenfol IS NULL OR lenfol <= 0 THEN NULL WHEN lenfol <= 30 THEN 1 WHEN lenfol <= 180 THEN 2 WHEN lenfol <= 540 THEN 3 ELSE 4 END AS label
  FROM heart_followup),
l AS (SELECT * FROM (UNPIVOT (SELECT * FROM b WHERE label IS NOT NULL)
                     ON age, bmi, diasbp, hr, sysbp, afb, av3, chf, cvd, gender, miord, mitype, sho
                     INTO NAME predictor VALUE level) WHERE level IS NOT NULL),
cells AS (SELECT predictor, level, label, count(*) AS o FROM l GROUP BY ALL),
rs AS (SELECT predictor, level, count(*) AS rn FROM l GROUP BY ALL),
cs AS (SELECT predictor, label, count(*) AS cn FROM l GROUP BY ALL),
tot AS (SELECT predictor, count(*) AS n, count(DISTINCT level) AS r, count(DISTINCT label) AS c FROM l GROUP BY ALL),
grid AS (SELECT rs.predictor, coalesce(cells.o, 0) AS o, rs.rn * cs.cn / tot.n AS e
         FROM rs JOIN cs USING (predictor) JOIN tot USING (predictor)
         LEFT JOIN cells ON cells.predictor = rs.predictor AND cells.level = rs.level AND cells.label = cs.label)
SELECT g.predictor, tot.n, sum((o - e) ^ 2 / e) AS chi2,
       CASE WHEN least(tot.r, tot.c) > 1 THEN sqrt(sum((o - e) ^ 2 / e) / (tot.n * (least(tot.r, tot.c) - 1))) END AS v
FROM grid g JOIN tot USING (predictor) GROUP BY g.predictor, tot.n, tot.r, tot.c
