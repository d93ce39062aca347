-- Users of each first week that were active in each later week.
WITH active AS (
    SELECT DISTINCT user_id, date_trunc('week', event_timestamp)::DATE AS week
    FROM ({clean_events_job}) WHERE user_id IS NOT NULL
), cohorts AS (
    SELECT user_id, min(week) AS cohort_week FROM active GROUP BY user_id
), sizes AS (
    SELECT cohort_week, count(*) AS cohort_users FROM cohorts GROUP BY cohort_week
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_number, cohort_users, count(*) AS active_users,
       count(*) / cohort_users AS retention
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week, cohort_users
