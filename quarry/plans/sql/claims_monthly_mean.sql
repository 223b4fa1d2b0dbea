-- Mean of the latest weekly values per series and calendar month.
WITH w AS (
  SELECT series_id, observation_date, value FROM weekly_claims
  QUALIFY row_number() OVER (PARTITION BY series_id, observation_date ORDER BY released_on DESC) = 1)
SELECT series_id, date_trunc('month', observation_date)::DATE AS month_start, avg(value) AS mean_value,
       count(value)::INT AS n_weeks
FROM w GROUP BY ALL HAVING count(value) > 0
