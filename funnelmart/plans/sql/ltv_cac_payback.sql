-- Won revenue of each channel cohort against the channel's spend in its month.
WITH events AS (FROM {{channel_cohort_events}} WHERE channel IS NOT NULL), spent AS (
    SELECT month AS cohort_month, c.channel, sum(cost) AS cost
    FROM {{costed_reports}} JOIN {{dim_campaigns}} c USING (campaign_id)
    GROUP BY ALL
), paybacks AS (
    SELECT cohort_month, channel, min(age) AS payback_month
    FROM (SELECT *, sum(won_amount) OVER (PARTITION BY cohort_month, channel ORDER BY age) AS so_far
          FROM events)
    JOIN spent USING (cohort_month, channel)
    WHERE cost > 0 AND so_far >= cost
    GROUP BY ALL
)
SELECT cohort_month, channel, count(DISTINCT user_id) AS cohort_users,
       count(DISTINCT user_id) FILTER (is_win) AS customers,
       sum(won_amount)::DOUBLE AS won_revenue, ifnull(cost, 0)::DOUBLE AS acquisition_spend,
       acquisition_spend / nullif(customers, 0) AS cac, won_revenue / nullif(customers, 0) AS ltv,
       won_revenue / nullif(acquisition_spend, 0) AS ltv_cac_ratio, payback_month
FROM events
LEFT JOIN spent USING (cohort_month, channel)
LEFT JOIN paybacks USING (cohort_month, channel)
GROUP BY cohort_month, channel, cost, payback_month
