-- Arrest class rules without those covered by a higher-ranked rule, numbered per class.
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
sets AS (SELECT itemset, count(*) AS n FROM subs GROUP BY itemset HAVING count(*) >= 5),
splits AS (SELECT s.itemset AS s, s.n AS n_ab,
                  list_filter(s.itemset, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS antecedent,
                  list_filter(s.itemset, lambda x, i: ((m >> (i - 1)) & 1) = 0) AS consequent
           FROM sets s, range(1, 16) r(m)
           WHERE len(s.itemset) >= 2 AND m < (1 << len(s.itemset)) - 1),
rules AS (SELECT antecedent, consequent, n_ab, a.n AS n_a, b.n AS n_b, total.n AS n_all
          FROM splits JOIN sets a ON a.itemset = antecedent JOIN sets b ON b.itemset = consequent, total
          WHERE n_ab::HUGEINT * total.n >= a.n::HUGEINT * b.n),
cls AS (SELECT *, CASE WHEN list_contains(consequent, 'Arrest=True') THEN 'T'
                       WHEN list_contains(consequent, 'Arrest=False') THEN 'F' END AS class,
               n_ab / n_all AS support, n_ab / n_a AS confidence, n_ab * n_all / (n_a * n_b) AS lift
        FROM rules),
ranked AS (SELECT *, row_number() OVER (PARTITION BY class ORDER BY confidence DESC, len(antecedent) DESC,
                                        array_to_string(antecedent, '|'), array_to_string(consequent, '|')) AS rnk
           FROM cls WHERE class IS NOT NULL),
kept AS (SELECT r.* FROM ranked r WHERE NOT EXISTS (
           SELECT 1 FROM ranked h WHERE h.class = r.class AND h.rnk < r.rnk AND list_has_all(h.antecedent, r.antecedent))),
survivors AS (SELECT *, row_number() OVER (PARTITION BY class ORDER BY rnk) AS rule_no FROM kept),
arrest_rules AS (SELECT class || rule_no AS rule_id, * FROM survivors)
SELECT rule_id, class, antecedent, consequent, support, confidence, lift FROM arrest_rules
