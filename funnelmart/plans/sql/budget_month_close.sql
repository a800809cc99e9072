-- Spend against budget for every campaign-month that has either.
WITH spent AS (
    SELECT month AS budget_month, campaign_id, sum(cost) AS cost, count(DISTINCT date) AS days,
           max(max(date)) OVER () AS today
    FROM {{costed_reports}}
    WHERE date IS NOT NULL AND campaign_id IS NOT NULL
    GROUP BY month, campaign_id
)
SELECT budget_month, campaign_id, monthly_allocated_budget AS budget,
       ifnull(cost, 0)::DOUBLE AS actual_spend, ifnull(days, 0) AS report_days,
       if(last_day(today) = last_day(budget_month),
          actual_spend * day(last_day(today)) / day(today), actual_spend) AS projected_spend,
       (budget::DECIMAL(18, 2) - ifnull(cost, 0))::DOUBLE AS remaining_budget,
       100 * actual_spend / nullif(budget, 0) AS burn_pct,
       CASE WHEN budget IS NULL THEN 'unbudgeted' WHEN days IS NULL THEN 'unused'
            WHEN remaining_budget < 0 THEN 'over' ELSE 'within' END AS status
FROM spent
FULL JOIN campaign_budgets_dim USING (budget_month, campaign_id)
