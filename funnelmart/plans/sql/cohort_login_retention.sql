-- Every user in every month up to the latest login, with their login days.
WITH ages AS (
    SELECT *, unnest(range(date_diff('month', cohort_month,
                                     (SELECT max(login_at) FROM product_logins_raw)) + 1))
                  AS age_month
    FROM (SELECT DISTINCT user_id, cohort_month, channel FROM {{channel_cohort_events}})
)
SELECT cohort_month, channel, age_month, count(DISTINCT a.user_id) AS cohort_users,
       count(DISTINCT l.user_id) AS active_users, count(l.day) AS login_days,
       100 * active_users / cohort_users AS retention_pct
FROM ages a
LEFT JOIN (SELECT DISTINCT user_id, login_at::DATE AS day FROM product_logins_raw) l
    ON l.user_id = a.user_id AND date_trunc('month', day) = cohort_month + to_months(age_month::INT)
GROUP BY cohort_month, channel, age_month
