-- Probability that a name is female under the character model and the
-- prediction by the training share of Female.
WITH train AS (SELECT name_id, first_name, gender FROM given_names WHERE first_name IS NOT NULL AND gender IS NOT NULL),
chars AS (SELECT name_id, gender, unnest(regexp_extract_all(first_name, '(?s).')) AS ch FROM train),
vocab AS (SELECT DISTINCT ch FROM (
            SELECT ch FROM chars
            UNION ALL SELECT chr(c::INT) FROM range(65, 91) t(c)
            UNION ALL SELECT chr(c::INT) FROM range(97, 123) t(c))),
v AS (SELECT count(*) AS v FROM vocab),
genders AS (SELECT gender, count(*) AS ng FROM train GROUP BY gender),
tot AS (SELECT count(*) AS n FROM train),
cnt AS (SELECT gender, ch, count(*) AS n_cf FROM chars GROUP BY ALL),
grid AS (SELECT g.gender, vocab.ch, coalesce(cnt.n_cf, 0) AS n_cf
         FROM genders g CROSS JOIN vocab LEFT JOIN cnt ON cnt.gender = g.gender AND cnt.ch = vocab.ch),
per AS (SELECT gender, sum(n_cf) AS n_c FROM grid GROUP BY gender),
model AS (SELECT grid.gender, grid.ch, ln((grid.n_cf + 0.01) / (per.n_c + 0.01 * v.v)) AS lp
          FROM grid JOIN per USING (gender), v),
scored AS (SELECT name_id, gender AS actual FROM given_names WHERE first_name IS NOT NULL),
sc AS (SELECT name_id, unnest(regexp_extract_all(first_name, '(?s).')) AS ch FROM given_names WHERE first_name IS NOT NULL),
sums AS (SELECT sc.name_id, sum(lp) FILTER (WHERE model.gender = 'Female') AS sf,
                sum(lp) FILTER (WHERE model.gender = 'Male') AS sm
         FROM sc JOIN model USING (ch) GROUP BY sc.name_id),
prior AS (SELECT max(ln(ng / tot.n)) FILTER (WHERE gender = 'Female') AS pf,
                 max(ln(ng / tot.n)) FILTER (WHERE gender = 'Male') AS pm,
                 max(ng / tot.n) FILTER (WHERE gender = 'Female') AS share
          FROM genders, tot),
p AS (SELECT s.name_id, s.actual,
             1.0 / (1.0 + exp((pm + coalesce(sm, 0)) - (pf + coalesce(sf, 0)))) AS p_female, share
      FROM scored s LEFT JOIN sums USING (name_id), prior)
SELECT name_id, p_female, CASE WHEN p_female > share THEN 'Female' ELSE 'Male' END AS predicted, actual FROM p
