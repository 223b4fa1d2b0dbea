-- Right-closed bin codes of the measures and the follow-up label.
SELECT patient_id,
  CASE WHEN age IS NULL OR age <= 0 THEN NULL WHEN age <= 67.5 THEN 0 WHEN age <= 72.5 THEN 1 WHEN age <= 85.5 THEN 2 ELSE 3 END AS age,
  CASE WHEN bmi IS NULL OR bmi <= 0 THEN NULL WHEN bmi <= 23.2982 THEN 0 WHEN bmi <= 24.2238 THEN 1 WHEN bmi <= 28.5612 THEN 2 ELSE 3 END AS bmi,
  CASE WHEN diasbp IS NULL OR diasbp <= 0 THEN NULL WHEN diasbp <= 60.5 THEN 0 WHEN diasbp <= 76.5 THEN 1 WHEN diasbp <= 97.5 THEN 2 ELSE 3 END AS diasbp,
  CASE WHEN hr IS NULL OR hr <= 0 THEN NULL WHEN hr <= 67.5 THEN 0 WHEN hr <= 83.5 THEN 1 WHEN hr <= 102.5 THEN 2 ELSE 3 END AS hr,
  CASE WHEN sysbp IS NULL OR sysbp <= 0 THEN NULL WHEN sysbp <= 106.5 THEN 0 WHEN sysbp <= 136.5 THEN 1 WHEN sysbp <= 185.0 THEN 2 ELSE 3 END AS sysbp,
  afb, av3, chf, cvd, gender, miord, mitype, sho,
  CASE WHEN lenfol IS NULL OR lenfol <= 0 THEN NULL WHEN lenfol <= 30 THEN 1 WHEN lenfol <= 180 THEN 2 WHEN lenfol <= 540 THEN 3 ELSE 4 END AS label
FROM heart_followup
