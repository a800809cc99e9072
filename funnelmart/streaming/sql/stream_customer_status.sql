-- Each user's last status change.
SELECT user_id, status_change_date, customer_status,
       ifnull(e.monthly_recurring_revenue, 0) AS monthly_recurring_revenue,
       min(status_change_date) OVER (PARTITION BY user_id) AS first_event_date,
       bool_or(customer_status IS NOT DISTINCT FROM 'Churned') OVER (PARTITION BY user_id)
           AS ever_churned
FROM crm_events_raw e
WHERE user_id IS NOT NULL AND status_change_date IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_id
    ORDER BY status_change_date DESC, loaded_at DESC, customer_status DESC,
             e.monthly_recurring_revenue DESC
)
