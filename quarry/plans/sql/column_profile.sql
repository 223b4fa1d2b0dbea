-- Type, missing and distinct counts of every column of student_records.
SELECT 1 AS position, 'student_id' AS "column", 'bigint' AS type, count(*) AS n_rows,
       count(*) - count(student_id) AS n_null, count(DISTINCT student_id) AS n_distinct FROM student_records
UNION ALL
SELECT 2 AS position, 'marital_status' AS "column", 'int' AS type, count(*) AS n_rows,
       count(*) - count(marital_status) AS n_null, count(DISTINCT marital_status) AS n_distinct FROM student_records
UNION ALL
SELECT 3 AS position, 'course' AS "column", 'int' AS type, count(*) AS n_rows,
       count(*) - count(course) AS n_null, count(DISTINCT course) AS n_distinct FROM student_records
UNION ALL
SELECT 4 AS position, 'daytime_evening_attendance' AS "column", 'int' AS type, count(*) AS n_rows,
       count(*) - count(daytime_evening_attendance) AS n_null, count(DISTINCT daytime_evening_attendance) AS n_distinct FROM student_records
UNION ALL
SELECT 5 AS position, 'displaced' AS "column", 'int' AS type, count(*) AS n_rows,
       count(*) - count(displaced) AS n_null, count(DISTINCT displaced) AS n_distinct FROM student_records
UNION ALL
SELECT 6 AS position, 'educational_special_needs' AS "column", 'int' AS type, count(*) AS n_rows,
       count(*) - count(educational_special_needs) AS n_null, count(DISTINCT educational_special_needs) AS n_distinct FROM student_records
UNION ALL
SELECT 7 AS position, 'debtor' AS "column", 'int' AS type, count(*) AS n_rows,
       count(*) - count(debtor) AS n_null, count(DISTINCT debtor) AS n_distinct FROM student_records
UNION ALL
SELECT 8 AS position, 'tuition_fees_up_to_date' AS "column", 'int' AS type, count(*) AS n_rows,
       count(*) - count(tuition_fees_up_to_date) AS n_null, count(DISTINCT tuition_fees_up_to_date) AS n_distinct FROM student_records
UNION ALL
SELECT 9 AS position, 'gender' AS "column", 'int' AS type, count(*) AS n_rows,
       count(*) - count(gender) AS n_null, count(DISTINCT gender) AS n_distinct FROM student_records
UNION ALL
SELECT 10 AS position, 'scholarship_holder' AS "column", 'int' AS type, count(*) AS n_rows,
       count(*) - count(scholarship_holder) AS n_null, count(DISTINCT scholarship_holder) AS n_distinct FROM student_records
UNION ALL
SELECT 11 AS position, 'age_at_enrollment' AS "column", 'int' AS type, count(*) AS n_rows,
       count(*) - count(age_at_enrollment) AS n_null, count(DISTINCT age_at_enrollment) AS n_distinct FROM student_records
UNION ALL
SELECT 12 AS position, 'international' AS "column", 'int' AS type, count(*) AS n_rows,
       count(*) - count(international) AS n_null, count(DISTINCT international) AS n_distinct FROM student_records
UNION ALL
SELECT 13 AS position, 'curricular_units_1st_sem_approved' AS "column", 'int' AS type, count(*) AS n_rows,
       count(*) - count(curricular_units_1st_sem_approved) AS n_null, count(DISTINCT curricular_units_1st_sem_approved) AS n_distinct FROM student_records
UNION ALL
SELECT 14 AS position, 'target' AS "column", 'string' AS type, count(*) AS n_rows,
       count(*) - count(target) AS n_null, count(DISTINCT target) AS n_distinct FROM student_records
