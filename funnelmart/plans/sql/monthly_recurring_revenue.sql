-- Every user's recurring revenue in every month, with their first paid month.
WITH closing AS (
    SELECT user_id, date_trunc('month', status_change_date)::DATE AS month,
           if(customer_status = 'Churned', 0, greatest(monthly_recurring_revenue, 0)) AS mrr
    FROM crm_events_raw
    WHERE user_id IS NOT NULL AND status_change_date IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY user_id, month
        ORDER BY status_change_date DESC, loaded_at DESC, customer_status DESC,
                 monthly_recurring_revenue DESC
    )
), grid AS (
    FROM (SELECT DISTINCT user_id FROM closing),
         (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
          FROM closing)
)
SELECT g.month, ifnull(c.mrr, 0) AS amount,
       lag(ifnull(c.mrr, 0), 1, 0) OVER (PARTITION BY g.user_id ORDER BY g.month) AS previous,
       min(if(c.mrr > 0, g.month, NULL)) OVER (PARTITION BY g.user_id) AS cohort_month
FROM grid g
ASOF LEFT JOIN closing c ON c.user_id = g.user_id AND g.month >= c.month
