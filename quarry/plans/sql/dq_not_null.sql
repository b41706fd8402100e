-- NULL counts in the eleven required columns of reviews and training attempts.
SELECT 'hr_performance_reviews' AS table_name, 'employee_id' AS column_name, CAST(count(*) FILTER (WHERE employee_id IS NULL) AS BIGINT) AS null_count FROM hr_performance_reviews
UNION ALL SELECT 'hr_performance_reviews', 'review_date', count(*) FILTER (WHERE review_date IS NULL) FROM hr_performance_reviews
UNION ALL SELECT 'hr_performance_reviews', 'reviewer_id', count(*) FILTER (WHERE reviewer_id IS NULL) FROM hr_performance_reviews
UNION ALL SELECT 'hr_performance_reviews', 'performance_score', count(*) FILTER (WHERE performance_score IS NULL) FROM hr_performance_reviews
UNION ALL SELECT 'hr_performance_reviews', 'goals_met', count(*) FILTER (WHERE goals_met IS NULL) FROM hr_performance_reviews
UNION ALL SELECT 'hr_performance_reviews', 'promotion_ready', count(*) FILTER (WHERE promotion_ready IS NULL) FROM hr_performance_reviews
UNION ALL SELECT 'hr_employee_training', 'employee_id', count(*) FILTER (WHERE employee_id IS NULL) FROM hr_employee_training
UNION ALL SELECT 'hr_employee_training', 'program_id', count(*) FILTER (WHERE program_id IS NULL) FROM hr_employee_training
UNION ALL SELECT 'hr_employee_training', 'completion_date', count(*) FILTER (WHERE completion_date IS NULL) FROM hr_employee_training
UNION ALL SELECT 'hr_employee_training', 'score', count(*) FILTER (WHERE score IS NULL) FROM hr_employee_training
UNION ALL SELECT 'hr_employee_training', 'passed', count(*) FILTER (WHERE passed IS NULL) FROM hr_employee_training
