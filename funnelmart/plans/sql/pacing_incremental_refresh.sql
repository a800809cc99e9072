-- The pacing fact, with each row's alert before the rows loaded from June 2025 on.
WITH all_reports AS (FROM marketing_perf_raw), earlier AS (
    WITH marketing_perf_raw AS (FROM all_reports WHERE loaded_at < '2025-06-01')
    FROM {{budget_pacing}}
)
SELECT p.*, e.pacing_status_alert AS previous_status
FROM {{budget_pacing}} p
LEFT JOIN earlier e
    ON (e.date, e.campaign_id, e.channel) IS NOT DISTINCT FROM (p.date, p.campaign_id, p.channel)
