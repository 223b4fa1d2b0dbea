-- Item sets in at least five training transactions of retail theft reports.
WITH l AS (
  SELECT *, upper(regexp_replace(location_description, '^\s+|\s+$', '', 'g')) AS location FROM theft_reports
  QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY updated_on DESC) = 1),
p AS (SELECT *, strptime(date, '%m/%d/%Y %I:%M:%S %p') AS ts FROM l
      WHERE year = 2025 AND beat IN (111, 112, 113, 1834)
        AND location IN ('DEPARTMENT STORE', 'SMALL RETAIL STORE', 'GROCERY FOOD STORE', 'DRUG STORE',
                         'CONVENIENCE STORE', 'GAS STATION', 'TAVERN/LIQUOR STORE', 'TAVERN / LIQUOR STORE',
                         'COMMERCIAL / BUSINESS OFFICE', 'RESTAURANT', 'APPLIANCE STORE', 'WAREHOUSE')),
t AS (SELECT report_id, arrest, CASE WHEN beat = 1834 THEN 'test' ELSE 'train' END AS split,
  list_sort([
    'Arrest=' || CASE WHEN arrest THEN 'True' ELSE 'False' END,
    'Location Description=' || location,
    'Month=' || month(ts),
    'Police Watch=' || CASE WHEN hour(ts) BETWEEN 5 AND 11 THEN 'First' WHEN hour(ts) = 12 THEN 'First->Second'
         WHEN hour(ts) BETWEEN 13 AND 19 THEN 'Second' WHEN hour(ts) = 20 THEN 'Second->Third'
         WHEN hour(ts) >= 21 OR hour(ts) <= 3 THEN 'Third' ELSE 'Third->First' END]) AS items
FROM p),
train AS (SELECT items FROM t WHERE split = 'train'),
total AS (SELECT count(*) AS n FROM train),
subs AS (SELECT list_filter(items, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS itemset
         FROM train, range(1, 16) r(m)),
sets AS (SELECT itemset, count(*) AS n FROM subs GROUP BY itemset HAVING count(*) >= 5)
SELECT itemset, len(itemset)::INT AS size, n, n / (SELECT n FROM total) AS support FROM sets
