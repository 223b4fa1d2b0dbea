-- Arrest rules of every district, tested on the reports of every other one.
WITH l AS (
  SELECT *, upper(regexp_replace(location_description, '^\s+|\s+$', '', 'g')) AS location FROM theft_reports
  QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY updated_on DESC) = 1),
p AS (SELECT *, strptime(date, '%m/%d/%Y %I:%M:%S %p') AS ts FROM l
      WHERE year = 2025 AND district IS NOT NULL
        AND location IN ('DEPARTMENT STORE', 'SMALL RETAIL STORE', 'GROCERY FOOD STORE', 'DRUG STORE',
                         'CONVENIENCE STORE', 'GAS STATION', 'TAVERN/LIQUOR STORE', 'TAVERN / LIQUOR STORE',
                         'COMMERCIAL / BUSINESS OFFICE', 'RESTAURANT', 'APPLIANCE STORE', 'WAREHOUSE')),
t AS (SELECT report_id, district, arrest, list_sort([
    'Arrest=' || CASE WHEN arrest THEN 'True' ELSE 'False' END,
    'Location Description=' || location,
    'Month=' || month(ts),
    'Police Watch=' || CASE WHEN hour(ts) BETWEEN 5 AND 11 THEN 'First' WHEN hour(ts) = 12 THEN 'First->Second'
         WHEN hour(ts) BETWEEN 13 AND 19 THEN 'Second' WHEN hour(ts) = 20 THEN 'Second->Third'
         WHEN hour(ts) >= 21 OR hour(ts) <= 3 THEN 'Third' ELSE 'Third->First' END]) AS items
  FROM p),
total AS (SELECT district, count(*) AS n, greatest(count(*) FILTER (arrest), count(*) FILTER (NOT arrest)) AS commoner
          FROM t GROUP BY district),
subs AS (SELECT district, list_filter(items, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS itemset FROM t, range(1, 16) r(m)),
sets AS (SELECT district, itemset, count(*) AS n FROM subs GROUP BY ALL HAVING count(*) >= 5),
splits AS (SELECT s.district, s.n AS n_ab,
                  list_filter(s.itemset, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS antecedent,
                  list_filter(s.itemset, lambda x, i: ((m >> (i - 1)) & 1) = 0) AS consequent
           FROM sets s, range(1, 16) r(m) WHERE len(s.itemset) >= 2 AND m < (1 << len(s.itemset)) - 1),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY district, class ORDER BY confidence DESC, len(antecedent) DESC,
                               array_to_string(antecedent, '|'), array_to_string(consequent, '|')) AS rnk
  FROM (SELECT s.district, s.antecedent, s.consequent, n_ab / a.n AS confidence,
               CASE WHEN list_contains(s.consequent, 'Arrest=True') THEN 'T'
                    WHEN list_contains(s.consequent, 'Arrest=False') THEN 'F' END AS class
        FROM splits s JOIN sets a ON a.district = s.district AND a.itemset = s.antecedent
                      JOIN sets b ON b.district = s.district AND b.itemset = s.consequent
                      JOIN total ON total.district = s.district
        WHERE n_ab::HUGEINT * total.n >= a.n::HUGEINT * b.n)
  WHERE class IS NOT NULL),
rules AS (SELECT r.* FROM ranked r WHERE NOT EXISTS (
            SELECT 1 FROM ranked h WHERE h.district = r.district AND h.class = r.class AND h.rnk < r.rnk
                                     AND list_has_all(h.antecedent, r.antecedent))),
decided AS (SELECT r.district AS rules_from, t.district AS tested_on, t.report_id, any_value(t.arrest) AS arrest,
                   arg_max(r.class, (r.confidence, r.class = 'T', -r.rnk)) = 'T' AS predicted
            FROM t JOIN rules r ON r.district <> t.district AND list_has_all(t.items, r.antecedent) GROUP BY ALL),
scores AS (SELECT rules_from, tested_on, count(*) AS n_predicted, count(*) FILTER (predicted = arrest) AS n_correct
           FROM decided GROUP BY ALL)
SELECT a.district AS rules_from, b.district AS tested_on,
       (SELECT count(*) FROM rules WHERE rules.district = a.district) AS n_rules, b.n,
       coalesce(n_predicted, 0) AS n_predicted, coalesce(n_correct, 0) AS n_correct,
       coalesce(n_correct / n_predicted, 0) AS accuracy, 1 - coalesce(n_predicted, 0) / b.n AS abstain_rate,
       b.commoner / b.n AS guess_accuracy
FROM total a JOIN total b ON a.district <> b.district
LEFT JOIN scores s ON s.rules_from = a.district AND s.tested_on = b.district
