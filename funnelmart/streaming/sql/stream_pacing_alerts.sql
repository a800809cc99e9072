-- The last pacing row of each campaign-month.
SELECT campaign_id, budget_month, date AS as_of_date, channel, cumulative_mtd_spend,
       target_linear_mtd_spend, pacing_status_alert
FROM {{budget_pacing}}
WHERE date IS NOT NULL AND campaign_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY campaign_id, budget_month ORDER BY date DESC, channel DESC NULLS LAST
)
