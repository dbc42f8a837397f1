-- Students of each starting week, and how many of them attend in each later week.
WITH weeks AS (
    SELECT DISTINCT user_id, CAST(date_trunc('week', class_date) AS DATE) AS week
    FROM class_joins WHERE user_id IN (SELECT user_id FROM users WHERE role = 'STUDENT')
), cohorts AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS students FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS week_no, students, count(*) AS attending, count(*) / any_value(students) AS share
FROM weeks JOIN cohorts USING (user_id) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week, students
