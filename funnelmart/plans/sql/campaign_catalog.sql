-- Where and when each campaign is mentioned.
WITH mentions(source, campaign_id, day, label) AS (
    SELECT 'report', campaign_id, date, channel FROM marketing_perf_raw
    UNION ALL SELECT 'conversion', campaign_id, conversion_date, NULL FROM conversion_raw
    UNION ALL SELECT 'budget', campaign_id, budget_month, channel FROM campaign_budgets_dim
    UNION ALL SELECT 'touchpoint', campaign_id, touched_at::DATE, NULL FROM event_touchpoints_raw
    UNION ALL SELECT 'opportunity', campaign_id, created_date, NULL FROM crm_opportunities_raw
)
SELECT campaign_id, ifnull(max(label) FILTER (source = 'report'), max(label)) AS channel,
       count(*) FILTER (source = 'report') AS report_rows,
       count(*) FILTER (source = 'conversion') AS conversion_rows,
       count(*) FILTER (source = 'budget') AS budget_rows,
       count(*) FILTER (source = 'touchpoint') AS touchpoint_rows,
       count(*) FILTER (source = 'opportunity') AS opportunity_rows,
       min(day) AS first_seen, max(day) AS last_seen
FROM mentions
WHERE campaign_id IS NOT NULL
GROUP BY ALL
