-- The manager last named for the employee up to the day of the review.
WITH r AS (SELECT DISTINCT review_id, employee_id, review_date, reviewer_id FROM hr_performance_reviews),
named AS (
  SELECT r.review_id, h.manager_id,
         row_number() OVER (PARTITION BY r.review_id ORDER BY h.effective_date DESC, h.change_id DESC) AS place
  FROM r JOIN hr_job_history h ON h.employee_id = r.employee_id
  WHERE h.manager_id IS NOT NULL AND h.effective_date <= r.review_date)
SELECT r.review_id, r.employee_id, r.review_date, r.reviewer_id, n.manager_id,
       r.reviewer_id = n.manager_id AS by_manager
FROM r LEFT JOIN named n ON n.review_id = r.review_id AND n.place = 1
