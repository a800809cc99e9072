-- Neighbouring pairs among each user's distinct events.
WITH events AS (
    SELECT *, row_number() OVER (
                  PARTITION BY user_id
                  ORDER BY status_change_date, loaded_at, customer_status,
                           monthly_recurring_revenue NULLS FIRST
              ) AS place
    FROM (SELECT DISTINCT * FROM crm_events_raw)
    WHERE user_id IS NOT NULL AND status_change_date IS NOT NULL AND customer_status IS NOT NULL
)
SELECT a.customer_status AS from_status, b.customer_status AS to_status, count(*) AS transitions,
       count(DISTINCT a.user_id) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY a.customer_status) AS share,
       avg(b.status_change_date - a.status_change_date) AS mean_days,
       sum(ifnull(b.monthly_recurring_revenue, 0) - ifnull(a.monthly_recurring_revenue, 0))::BIGINT
           AS mrr_change
FROM events a
JOIN events b ON b.user_id = a.user_id AND b.place = a.place + 1
GROUP BY a.customer_status, b.customer_status
