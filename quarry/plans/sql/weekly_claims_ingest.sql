-- Latest release per series and week, with the number of releases.
SELECT series_id, observation_date, value, released_on,
       (count(DISTINCT released_on) OVER (PARTITION BY series_id, observation_date))::INT AS n_releases
FROM weekly_claims
QUALIFY row_number() OVER (PARTITION BY series_id, observation_date ORDER BY released_on DESC) = 1
