-- Multinomial naive Bayes of gender on character counts (alpha 0.01) over the
-- gender x vocabulary grid; vocabulary: the 52 ASCII letters plus every other
-- character seen in training names.
WITH train AS (SELECT name_id, first_name, gender FROM given_names WHERE first_name IS NOT NULL AND gender IS NOT NULL),
chars AS (SELECT name_id, gender, unnest(regexp_extract_all(first_name, '(?s).')) AS ch FROM train),
vocab AS (SELECT DISTINCT ch FROM (
            SELECT ch FROM chars
            UNION ALL SELECT chr(c::INT) FROM range(65, 91) t(c)
            UNION ALL SELECT chr(c::INT) FROM range(97, 123) t(c))),
v AS (SELECT count(*) AS v FROM vocab),
genders AS (SELECT gender, count(*) AS n FROM train GROUP BY gender),
tot AS (SELECT count(*) AS n FROM train),
cnt AS (SELECT gender, ch, count(*) AS n_cf FROM chars GROUP BY ALL),
grid AS (SELECT g.gender, vocab.ch, coalesce(cnt.n_cf, 0) AS n_cf
         FROM genders g CROSS JOIN vocab LEFT JOIN cnt ON cnt.gender = g.gender AND cnt.ch = vocab.ch),
per AS (SELECT gender, sum(n_cf) AS n_c FROM grid GROUP BY gender)
SELECT grid.gender, grid.ch AS char, grid.n_cf, ln((grid.n_cf + 0.01) / (per.n_c + 0.01 * v.v)) AS log_prob,
       ln(genders.n / tot.n) AS log_prior
FROM grid JOIN per USING (gender) JOIN genders USING (gender), v, tot
