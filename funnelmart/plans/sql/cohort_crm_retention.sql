-- Paying customers and their revenue against those of their first month.
WITH cells AS (
    SELECT cohort_month, date_diff('month', cohort_month, month) AS age_month,
           count(*) FILTER (amount > 0) AS customers, sum(amount)::BIGINT AS mrr
    FROM {{monthly_recurring_revenue}}
    WHERE month >= cohort_month
    GROUP BY ALL
)
SELECT cohort_month, c.age_month, s.customers AS cohort_customers, s.mrr AS starting_mrr,
       c.customers AS paying_customers, c.mrr,
       100 * c.customers / s.customers AS customer_retention_pct,
       100 * c.mrr / s.mrr AS net_revenue_retention_pct
FROM cells c
JOIN (FROM cells WHERE age_month = 0) s USING (cohort_month)
