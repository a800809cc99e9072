-- Sums and ratios at four levels.
WITH dated AS (
    SELECT *, date_trunc('month', date)::DATE AS month, analytical_spend::DECIMAL(18, 2) AS cost,
           attributed_revenue::DECIMAL(18, 2) AS won
    FROM {{marketing_performance}}
    WHERE date IS NOT NULL
)
SELECT ['month_channel', 'month', 'channel', 'total'][grouping(month, channel) + 1] AS level,
       month, channel,
       ifnull(sum(cost), 0)::DOUBLE AS spend,
       ifnull(sum(COLUMNS(['impressions', 'clicks', 'sessions', 'total_conversions', 'mql_count',
                           'closed_won_count'])), 0)::BIGINT AS '\0',
       ifnull(sum(won), 0)::DOUBLE AS attributed_revenue,
       100 * sum(d.clicks) FILTER (d.impressions IS NOT NULL)
           / nullif(sum(d.impressions) FILTER (d.clicks IS NOT NULL), 0) AS click_through_rate,
       100 * sum(d.total_conversions) / nullif(sum(d.sessions), 0) AS conversion_rate,
       sum(cost) / nullif(sum(d.mql_count), 0) AS cost_per_mql,
       sum(cost) FILTER (is_paid_channel)
           / nullif(sum(d.closed_won_count) FILTER (is_paid_channel), 0) AS cac,
       sum(won) FILTER (is_paid_channel) / nullif(sum(cost) FILTER (is_paid_channel), 0) AS roas
FROM dated d
GROUP BY CUBE (month, channel)
