-- Spend, reporting gaps and late rows by month and channel.
SELECT month, channel, count(*) AS report_rows,
       sum(spend::DECIMAL(18, 2))::DOUBLE AS platform_reported_spend,
       sum(cost)::DOUBLE AS analytical_spend,
       sum(least(cost, 0))::DOUBLE AS credits,
       count(*) FILTER (spend IS NULL AND spend_type = 'Zero-Cost') AS zero_cost_rows,
       count(*) FILTER (spend IS NULL AND spend_type <> 'Zero-Cost') AS missing_spend_rows,
       count(*) - count(impressions) AS untracked_impression_rows,
       count(*) - count(clicks) AS missing_click_rows,
       count(*) - count(sessions) AS missing_session_rows,
       count(*) FILTER (loaded_at >= date + 2) AS late_rows,
       sum(if(loaded_at >= date + 2, cost, 0))::DOUBLE AS late_spend
FROM {{costed_reports}}
GROUP BY ALL
