-- Whole-series statistics of the latest weekly values.
WITH w AS (
  SELECT series_id, observation_date, value FROM weekly_claims
  QUALIFY row_number() OVER (PARTITION BY series_id, observation_date ORDER BY released_on DESC) = 1)
SELECT series_id, count(value) AS n, count(*) FILTER (WHERE value IS NULL) AS n_null, min(value) AS min,
       max(value) AS max, sum(value)::BIGINT AS sum, avg(value) AS mean, var_samp(value) AS var,
       min(observation_date) AS first_date, max(observation_date) AS last_date
FROM w GROUP BY series_id
