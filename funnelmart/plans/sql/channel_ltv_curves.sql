-- Every user at every age that they have reached, pooled by channel.
WITH events AS (FROM {{channel_cohort_events}}), ages AS (
    SELECT *, unnest(range(date_diff('month', cohort_month, (SELECT max(month) FROM events)) + 1))
                  AS age_month
    FROM events
)
SELECT channel, age_month, count(DISTINCT user_id) AS eligible_users,
       count(DISTINCT user_id) FILTER (age = age_month) AS active_users,
       sum(if(age <= age_month, won_amount, 0))::DOUBLE AS cumulative_won_revenue,
       cumulative_won_revenue / eligible_users AS ltv_per_user
FROM ages
GROUP BY channel, age_month
