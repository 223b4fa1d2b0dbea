-- Month rows with the mean value of each day-based week of month.
WITH w AS (
  SELECT series_id, observation_date, value FROM weekly_claims
  QUALIFY row_number() OVER (PARTITION BY series_id, observation_date ORDER BY released_on DESC) = 1),
p AS (
  SELECT series_id, year(observation_date) AS year, month(observation_date) AS month,
    avg(value) FILTER (WHERE (day(observation_date) - 1) // 7 + 1 = 1) AS w1,
    avg(value) FILTER (WHERE (day(observation_date) - 1) // 7 + 1 = 2) AS w2,
    avg(value) FILTER (WHERE (day(observation_date) - 1) // 7 + 1 = 3) AS w3,
    avg(value) FILTER (WHERE (day(observation_date) - 1) // 7 + 1 = 4) AS w4,
    avg(value) FILTER (WHERE (day(observation_date) - 1) // 7 + 1 = 5) AS w5
  FROM w GROUP BY ALL)
SELECT *, CASE WHEN w5 IS NOT NULL THEN 'five' ELSE 'four' END AS "group",
       (w1 IS NOT NULL AND w2 IS NOT NULL AND w3 IS NOT NULL AND w4 IS NOT NULL) AS complete
FROM p
