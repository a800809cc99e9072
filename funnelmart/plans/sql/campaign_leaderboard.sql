-- The ten best returns in each month and channel.
WITH candidates AS (
    SELECT date_trunc('month', date)::DATE AS month, channel, campaign_id,
           sum(round(analytical_spend * 100)::BIGINT) AS pence,
           sum(round(attributed_revenue * 100)::BIGINT) AS won_pence,
           sum(closed_won_count)::BIGINT AS wins,
           round(1e4 * won_pence / pence) / 1e4 AS roas
    FROM {{marketing_performance}}
    WHERE is_paid_channel AND date IS NOT NULL AND campaign_id IS NOT NULL AND channel IS NOT NULL
    GROUP BY month, channel, campaign_id
    HAVING pence > 0
)
SELECT month, channel,
       row_number() OVER (PARTITION BY month, channel ORDER BY roas DESC, pence DESC, campaign_id)
           AS rank,
       campaign_id, pence / 100 AS spend, won_pence / 100 AS attributed_revenue,
       wins AS closed_won_count, roas,
       pence / sum(pence) OVER (PARTITION BY month, channel) AS spend_share
FROM candidates
QUALIFY rank <= 10
