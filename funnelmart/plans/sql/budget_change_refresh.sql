-- The pacing fact, with each row's budget and alert before the budgets from April 2025 on.
WITH all_budgets AS (FROM campaign_budgets_dim), earlier AS (
    WITH campaign_budgets_dim AS (FROM all_budgets WHERE budget_month < '2025-04-01')
    FROM {{budget_pacing}}
)
SELECT p.*, e.monthly_allocated_budget AS previous_budget, e.pacing_status_alert AS previous_status
FROM {{budget_pacing}} p
JOIN earlier e
    ON (e.date, e.campaign_id, e.channel) IS NOT DISTINCT FROM (p.date, p.campaign_id, p.channel)
