-- Month-to-month changes in recurring revenue, by kind.
SELECT month, sum(previous)::BIGINT AS opening_mrr,
       sum(if(month = cohort_month, amount, 0))::BIGINT AS new_mrr,
       sum(if(month > cohort_month AND previous = 0, amount, 0))::BIGINT AS reactivated_mrr,
       sum(if(previous > 0, greatest(amount - previous, 0), 0))::BIGINT AS expansion_mrr,
       sum(if(amount > 0, greatest(previous - amount, 0), 0))::BIGINT AS contraction_mrr,
       sum(if(amount = 0, previous, 0))::BIGINT AS churned_mrr,
       sum(amount)::BIGINT AS closing_mrr, count(*) FILTER (amount > 0) AS paying_customers
FROM {{monthly_recurring_revenue}}
GROUP BY ALL
