-- Active users by acquisition month and age.
SELECT cohort_month, age AS age_month, count(*) AS conversions, cohort_users,
       count(DISTINCT user_id) AS approx_active_users,
       100 * approx_active_users / cohort_users AS approx_retention_pct
FROM (SELECT *, count(DISTINCT user_id) OVER (PARTITION BY cohort_month) AS cohort_users
      FROM {{channel_cohort_events}})
GROUP BY cohort_month, age, cohort_users
