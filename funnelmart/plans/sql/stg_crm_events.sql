-- Status changes that have both keys, with their segment.
SELECT user_id, status_change_date, customer_status,
       ifnull(monthly_recurring_revenue, 0)::DOUBLE AS monthly_recurring_revenue,
       segment IS DISTINCT FROM 'Free' AS is_paying_customer,
       ifnull(segment, 'Unknown') AS customer_segment
FROM crm_events_raw
LEFT JOIN (VALUES ('Churned', 'Lost'), ('Upgraded to Premium', 'Expansion'),
                  ('Active Free Tier', 'Free')) segments(customer_status, segment)
    USING (customer_status)
WHERE user_id IS NOT NULL AND status_change_date IS NOT NULL
