-- The spend columns of the pacing fact.
SELECT date, campaign_id, channel, daily_actual_spend, budget_month, cumulative_mtd_spend
FROM {{budget_pacing}}
