-- Spend and the revenue of three attribution models by channel.
WITH amounts AS (
    SELECT campaign_id, cost FROM {{costed_reports}}
    UNION ALL BY NAME SELECT campaign_id, amount AS closed FROM {{valued_conversions}} WHERE is_win
    UNION ALL BY NAME SELECT campaign_id, credited_revenue AS even FROM {{attribution_linear}}
    UNION ALL BY NAME SELECT campaign_id, credited_revenue AS placed FROM {{attribution_position}}
)
SELECT channel, ifnull(sum(cost), 0)::DOUBLE AS spend,
       ifnull(sum(closed), 0)::DOUBLE AS last_touch_revenue,
       ifnull(sum(even), 0) AS linear_revenue, ifnull(sum(placed), 0) AS position_revenue,
       last_touch_revenue / nullif(spend, 0) AS last_touch_roas,
       linear_revenue / nullif(spend, 0) AS linear_roas,
       position_revenue / nullif(spend, 0) AS position_roas
FROM amounts
LEFT JOIN {{dim_campaigns}} USING (campaign_id)
GROUP BY channel
