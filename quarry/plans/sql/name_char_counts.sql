-- Code-point counts of every given name.
SELECT name_id, ch AS char, count(*) AS count
FROM (SELECT name_id, unnest(regexp_extract_all(first_name, '(?s).')) AS ch
      FROM given_names WHERE first_name IS NOT NULL)
GROUP BY name_id, ch
