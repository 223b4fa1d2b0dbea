WITH releases AS (
    SELECT DISTINCT series_id, observation_date, released_on, value, date_trunc('month', observation_date)::DATE AS month_start
    FROM weekly_claims
),
known AS (SELECT DISTINCT series_id, month_start, released_on AS known_on FROM releases),
latest AS (
    SELECT k.series_id, k.month_start, k.known_on, r.value
    FROM known k
    JOIN releases r ON r.series_id = k.series_id AND r.month_start = k.month_start AND r.released_on <= k.known_on
    QUALIFY row_number() OVER (PARTITION BY k.series_id, k.month_start, k.known_on, r.observation_date ORDER BY r.released_on DESC) = 1
)
SELECT series_id, month_start, known_on,
       lead(known_on) OVER (PARTITION BY series_id, month_start ORDER BY known_on) AS known_until,
       avg(value) AS mean_value, count(value)::INTEGER AS n_weeks
FROM latest
GROUP BY series_id, month_start, known_on
