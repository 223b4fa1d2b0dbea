-- Reports and arrests per year, month and police watch (latest versions).
WITH l AS (
  SELECT * FROM theft_reports
  QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY updated_on DESC) = 1),
p AS (SELECT year, strptime(date, '%m/%d/%Y %I:%M:%S %p') AS ts, arrest FROM l),
w AS (
  SELECT year, month(ts) AS month,
    CASE WHEN hour(ts) BETWEEN 5 AND 11 THEN 'First' WHEN hour(ts) = 12 THEN 'First->Second'
         WHEN hour(ts) BETWEEN 13 AND 19 THEN 'Second' WHEN hour(ts) = 20 THEN 'Second->Third'
         WHEN hour(ts) >= 21 OR hour(ts) <= 3 THEN 'Third' WHEN hour(ts) = 4 THEN 'Third->First' END AS watch,
    arrest FROM p)
SELECT year, month, watch, count(*) AS n, count(*) FILTER (WHERE arrest) AS arrests,
       count(*) FILTER (WHERE arrest) / count(*) AS arrest_rate
FROM w GROUP BY year, month, watch
