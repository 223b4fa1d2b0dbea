-- Per target and column: count, mean, sample std, min, quartiles and max.
WITH l AS (UNPIVOT (SELECT * EXCLUDE (student_id) FROM student_records)
           ON COLUMNS(* EXCLUDE (target)) INTO NAME "column" VALUE v)
SELECT target, "column", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v)::DOUBLE AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       max(v)::DOUBLE AS max
FROM l GROUP BY ALL
