-- Every month of the plan by every campaign.
WITH months AS (
    SELECT unnest(generate_series(min(budget_month), max(budget_month), INTERVAL 1 MONTH))::DATE
               AS budget_month
    FROM campaign_budgets_dim
), grid AS (FROM months, (SELECT DISTINCT campaign_id FROM campaign_budgets_dim))
SELECT budget_month, campaign_id,
       quarter(budget_month) AS quarter, month(budget_month) AS month_num,
       b.monthly_allocated_budget IS NOT NULL AS has_budget,
       ifnull(b.monthly_allocated_budget, 0) AS monthly_allocated_budget,
       sum(ifnull(b.monthly_allocated_budget, 0)::DECIMAL(18, 2)) OVER (
           PARTITION BY campaign_id, year(budget_month), quarter(budget_month) ORDER BY budget_month
       )::DOUBLE AS quarter_to_date_budget
FROM grid
LEFT JOIN campaign_budgets_dim b USING (budget_month, campaign_id)
