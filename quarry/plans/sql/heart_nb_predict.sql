-- Posterior label probabilities per patient under categorical naive Bayes
-- (alpha 0, all 13 binned predictors) fitted on the same complete rows.
WITH b AS (
  SELECT patient_id,
    CASE WHEN age IS NULL OR age <= 0 THEN NULL WHEN age <= 67.5 THEN 0 WHEN age <= 72.5 THEN 1 WHEN age <= 85.5 THEN 2 ELSE 3 END AS age,
    CASE WHEN bmi IS NULL OR bmi <= 0 THEN NULL WHEN bmi <= 23.2982 THEN 0 WHEN bmi <= 24.2238 THEN 1 WHEN bmi <= 28.5612 THEN 2 ELSE 3 END AS bmi,
    CASE WHEN diasbp IS NULL OR diasbp <= 0 THEN NULL WHEN diasbp <= 60.5 THEN 0 WHEN diasbp <= 76.5 THEN 1 WHEN diasbp <= 97.5 THEN 2 ELSE 3 END AS diasbp,
    CASE WHEN hr IS NULL OR hr <= 0 THEN NULL WHEN hr <= 67.5 THEN 0 WHEN hr <= 83.5 THEN 1 WHEN hr <= 102.5 THEN 2 ELSE 3 END AS hr,
    CASE WHEN sysbp IS NULL OR sysbp <= 0 THEN NULL WHEN sysbp <= 106.5 THEN 0 WHEN sysbp <= 136.5 THEN 1 WHEN sysbp <= 185.0 THEN 2 ELSE 3 END AS sysbp,
    afb, av3, chf, cvd, gender, miord, mitype, sho,
    CASE WHEN lenfol IS NULL OR lenfol <= 0 THEN NULL WHEN lenfol <= 30 THEN 1 WHEN lenfol <= 180 THEN 2 WHEN lenfol <= 540 THEN 3 ELSE 4 END AS label
  FROM heart_followup),
r AS (SELECT * FROM b WHERE COLUMNS(*) IS NOT NULL),
l AS (UNPIVOT r ON age, bmi, diasbp, hr, sysbp, afb, av3, chf, cvd, gender, miord, mitype, sho
      INTO NAME predictor VALUE level),
cells AS (SELECT predictor, level, label, count(*) AS n FROM l GROUP BY ALL),
labels AS (SELECT label, count(*) AS n_c FROM r GROUP BY label),
tot AS (SELECT count(*) AS n FROM r),
pl AS (SELECT l.patient_id, lb.label, lb.n_c / tot.n AS prior,
              coalesce(c.n, 0) / lb.n_c AS cond
       FROM l CROSS JOIN labels lb CROSS JOIN tot
       LEFT JOIN cells c ON c.predictor = l.predictor AND c.level = l.level AND c.label = lb.label),
joint AS (SELECT patient_id, label,
                 CASE WHEN min(cond) = 0 THEN 0.0 ELSE any_value(prior) * exp(sum(ln(cond))) END AS j
          FROM pl GROUP BY patient_id, label),
post AS (SELECT patient_id, label, j, sum(j) OVER (PARTITION BY patient_id) AS s FROM joint),
wide AS (SELECT patient_id,
                max(CASE WHEN label = 1 AND s > 0 THEN j / s END) AS p1, max(CASE WHEN label = 2 AND s > 0 THEN j / s END) AS p2,
                max(CASE WHEN label = 3 AND s > 0 THEN j / s END) AS p3, max(CASE WHEN label = 4 AND s > 0 THEN j / s END) AS p4,
                CASE WHEN max(s) > 0 THEN arg_max(label, (j, -label)) END AS predicted
         FROM post GROUP BY patient_id)
SELECT w.patient_id, r.label, p1, p2, p3, p4, predicted::INT AS predicted FROM wide w JOIN r USING (patient_id)
