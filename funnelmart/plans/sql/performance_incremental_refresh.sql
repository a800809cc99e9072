-- The performance fact, with what was loaded from June 2025 on marked as new.
-- Ratios are rounded as quotients of whole numbers, which keeps exact halves exact.
WITH credited AS (
    SELECT r.*, (r.cost * 100)::HUGEINT AS pence, r.spend_type <> 'Zero-Cost' AS paid, f.*
    FROM {{costed_reports}} r, LATERAL (
        SELECT count(*) AS events,
               count(*) FILTER (c.conversion_type = 'MQL') AS leads,
               count(*) FILTER (c.conversion_type = 'Demo Request') AS demos,
               count(*) FILTER (c.conversion_type = 'Trial Sign-up') AS trials,
               count(*) FILTER (c.is_win) AS wins,
               count(*) FILTER (c.loaded_at >= '2025-06-01') AS new_events,
               (ifnull(sum(c.won_amount), 0) * 100)::HUGEINT AS won_pence
        FROM {{valued_conversions}} c
        WHERE c.conversion_date = r.date AND c.campaign_id = r.campaign_id
    ) f
)
SELECT date, campaign_id, channel, source_medium, paid AS is_paid_channel,
       impressions, clicks, sessions, spend,
       spend AS platform_reported_spend,
       cost::DOUBLE AS analytical_spend,
       greatest(0, ifnull(clicks, 0) - ifnull(sessions, 0)) AS click_dropoff_volume,
       events AS total_conversions, leads AS mql_count, demos AS demo_request_count,
       trials AS trial_count, wins AS closed_won_count,
       won_pence / 100 AS attributed_revenue,
       round(1e6 * clicks / nullif(impressions, 0)) / 1e4 AS click_through_rate,
       round(pence / nullif(clicks, 0)) / 100 AS cost_per_click,
       round(1e6 * events / nullif(sessions, 0)) / 1e4 AS conversion_rate,
       round(pence / nullif(leads, 0)) / 100 AS cost_per_mql,
       round(pence / nullif(demos, 0)) / 100 AS cost_per_demo,
       round(sum(pence) OVER week / count(*) OVER week) / 100 AS rolling_7day_avg_spend,
       if(paid, round(pence / nullif(wins, 0)) / 100, NULL) AS cac,
       if(paid, round(1e4 * won_pence / nullif(pence, 0)) / 1e4, NULL) AS roas,
       loaded_at >= '2025-06-01' AS is_new_row,
       new_events AS new_conversions
FROM credited
WINDOW week AS (
    PARTITION BY campaign_id
    ORDER BY date NULLS FIRST, channel NULLS FIRST, source_medium NULLS FIRST,
             impressions NULLS FIRST, clicks NULLS FIRST, spend NULLS FIRST, sessions NULLS FIRST,
             loaded_at
    ROWS 6 PRECEDING
)
