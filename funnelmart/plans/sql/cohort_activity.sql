-- The lifecycle table summed by cohort and age.
SELECT acquisition_cohort_month AS cohort_month, acquisition_campaign_id AS campaign_id,
       cohort_age_month AS age, count(DISTINCT user_id) AS active_users,
       round(sum(revenue), 2) AS revenue, round(sum(if(is_win, revenue, 0)), 2) AS won_revenue,
       count(*) FILTER (is_win) AS wins,
       count(DISTINCT user_id) FILTER (conversion_date = first_win) AS new_customers
FROM (
    SELECT *, conversion_type = 'Closed Won' AS is_win,
           min(conversion_date) FILTER (is_win) OVER (PARTITION BY user_id) AS first_win
    FROM {{user_lifecycle}}
)
GROUP BY ALL
