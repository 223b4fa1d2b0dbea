-- Frequency and share of each recorded gender, null included.
SELECT gender, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM given_names GROUP BY gender
