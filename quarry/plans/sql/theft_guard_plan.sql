-- Watch with the rarest arrests for each district and kind of store in 2025.
WITH l AS (
  SELECT *, upper(regexp_replace(location_description, '^\s+|\s+$', '', 'g')) AS location FROM theft_reports
  QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY updated_on DESC) = 1),
p AS (SELECT *, hour(strptime(date, '%m/%d/%Y %I:%M:%S %p')) AS h FROM l
      WHERE year = 2025
        AND location IN ('DEPARTMENT STORE', 'SMALL RETAIL STORE', 'GROCERY FOOD STORE', 'DRUG STORE',
                         'CONVENIENCE STORE', 'GAS STATION', 'TAVERN/LIQUOR STORE', 'TAVERN / LIQUOR STORE',
                         'COMMERCIAL / BUSINESS OFFICE', 'RESTAURANT', 'APPLIANCE STORE', 'WAREHOUSE')),
g AS (
  SELECT district, location,
         CASE WHEN h BETWEEN 5 AND 11 THEN 'First' WHEN h = 12 THEN 'First->Second'
              WHEN h BETWEEN 13 AND 19 THEN 'Second' WHEN h = 20 THEN 'Second->Third'
              WHEN h >= 21 OR h <= 3 THEN 'Third' ELSE 'Third->First' END AS watch,
         count(*) AS n, count(*) FILTER (NOT arrest) AS n_no_arrest
  FROM p GROUP BY ALL),
d AS (SELECT *, sum(n) OVER (PARTITION BY district) AS all_n, sum(n_no_arrest) OVER (PARTITION BY district) AS all_no FROM g)
SELECT district, location, watch, n, n_no_arrest, n_no_arrest / n AS confidence,
       (n_no_arrest / n) / (all_no / all_n) AS lift
FROM d WHERE n_no_arrest >= 5 AND n_no_arrest * all_n >= all_no * n
QUALIFY row_number() OVER (PARTITION BY district, location ORDER BY n_no_arrest / n DESC, n DESC, watch) = 1
