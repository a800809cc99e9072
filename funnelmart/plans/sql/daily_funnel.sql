-- Conversions by stage per day and campaign.
SELECT conversion_date, campaign_id, count(*) AS total_conversions,
       count(*) FILTER (conversion_type = 'MQL') AS mql_count,
       count(*) FILTER (conversion_type = 'Demo Request') AS demo_request_count,
       count(*) FILTER (conversion_type = 'Trial Sign-up') AS trial_count,
       count(*) FILTER (is_win) AS closed_won_count,
       sum(won_amount)::DOUBLE AS attributed_revenue
FROM {{valued_conversions}}
GROUP BY ALL
