-- Vocabulary characters with their total count over training names.
WITH train AS (SELECT name_id, first_name FROM given_names WHERE first_name IS NOT NULL AND gender IS NOT NULL),
chars AS (SELECT unnest(regexp_extract_all(first_name, '(?s).')) AS ch FROM train),
vocab AS (SELECT DISTINCT ch FROM (
            SELECT ch FROM chars
            UNION ALL SELECT chr(c::INT) FROM range(65, 91) t(c)
            UNION ALL SELECT chr(c::INT) FROM range(97, 123) t(c))),
cnt AS (SELECT ch, count(*) AS total FROM chars GROUP BY ch)
SELECT vocab.ch AS char, coalesce(total, 0) AS total, coalesce(total, 0) > 0 AS keep
FROM vocab LEFT JOIN cnt USING (ch)
