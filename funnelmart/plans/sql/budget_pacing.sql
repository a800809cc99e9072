-- Running spend against an even use of the month's budget.
WITH days AS (
    SELECT date, month, campaign_id, channel, spend_type, sum(cost) AS cost
    FROM {{costed_reports}}
    GROUP BY ALL
), paced AS (
    SELECT d.*,
           sum(cost) OVER (PARTITION BY d.campaign_id, month ORDER BY date, d.channel NULLS FIRST)
               AS spent,
           ifnull(b.monthly_allocated_budget, 0)::DECIMAL(18, 2) AS budget,
           (round((budget * 100)::HUGEINT * day(date) / day(last_day(date))) / 100)::DECIMAL(18, 2)
               AS target,
           if(spend_type = 'Bursty', 0.40, 0.15) AS band
    FROM days d
    LEFT JOIN campaign_budgets_dim b ON b.campaign_id = d.campaign_id AND b.budget_month = d.month
)
SELECT date, month AS budget_month, campaign_id, channel, spend_type AS channel_spend_type,
       cost::DOUBLE AS daily_actual_spend,
       spent::DOUBLE AS cumulative_mtd_spend,
       target::DOUBLE AS target_linear_mtd_spend,
       budget::DOUBLE AS monthly_allocated_budget,
       if(budget = 0, 0, round((spent * 1000000)::HUGEINT / (budget * 100)::HUGEINT) / 100)
           AS monthly_budget_burn_pct,
       (spent - target)::DOUBLE AS budget_variance_amount,
       CASE WHEN spend_type = 'Zero-Cost' THEN 'N/A (Zero-Cost Channel)'
            WHEN spent - target > band * target THEN 'OVERPACING (High Burn)'
            WHEN target - spent > band * target THEN 'UNDERPACING (Stalled)'
            ELSE if(spend_type = 'Bursty', 'OPTIMAL (Bursty Channel)', 'OPTIMAL')
       END AS pacing_status_alert
FROM paced
