-- Validity of each student row and the first failing column in table order.
SELECT student_id, reason IS NULL AS valid, reason FROM (
  SELECT student_id, CASE
    WHEN student_id IS NULL THEN 'student_id'
    WHEN marital_status IS NULL OR marital_status NOT BETWEEN 1 AND 6 THEN 'marital_status'
    WHEN course IS NULL OR course NOT BETWEEN 1 AND 17 THEN 'course'
    WHEN daytime_evening_attendance IS NULL OR daytime_evening_attendance NOT IN (0, 1) THEN 'daytime_evening_attendance'
    WHEN displaced IS NULL OR displaced NOT IN (0, 1) THEN 'displaced'
    WHEN educational_special_needs IS NULL OR educational_special_needs NOT IN (0, 1) THEN 'educational_special_needs'
    WHEN debtor IS NULL OR debtor NOT IN (0, 1) THEN 'debtor'
    WHEN tuition_fees_up_to_date IS NULL OR tuition_fees_up_to_date NOT IN (0, 1) THEN 'tuition_fees_up_to_date'
    WHEN gender IS NULL OR gender NOT IN (0, 1) THEN 'gender'
    WHEN scholarship_holder IS NULL OR scholarship_holder NOT IN (0, 1) THEN 'scholarship_holder'
    WHEN age_at_enrollment IS NULL OR age_at_enrollment NOT BETWEEN 17 AND 70 THEN 'age_at_enrollment'
    WHEN international IS NULL OR international NOT IN (0, 1) THEN 'international'
    WHEN curricular_units_1st_sem_approved IS NULL OR curricular_units_1st_sem_approved NOT BETWEEN 0 AND 26 THEN 'curricular_units_1st_sem_approved'
    WHEN target IS NULL OR target NOT IN ('Dropout', 'Enrolled', 'Graduate') THEN 'target'
  END AS reason FROM student_records)
