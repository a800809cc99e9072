-- Outcomes and averages of opportunities by channel and tier.
SELECT channel, deal_size_tier, count(*) AS opportunities,
       count(*) FILTER (stage = 'Closed Won') AS won,
       count(*) FILTER (stage = 'Closed Lost') AS lost,
       opportunities - won - lost AS still_open,
       ifnull(sum(deal_size) FILTER (stage NOT IN ('Closed Won', 'Closed Lost')), 0) AS open_value,
       won / nullif(won + lost, 0) AS win_rate,
       avg(deal_size) FILTER (stage = 'Closed Won') AS avg_won_deal_size,
       avg(close_date - created_date) FILTER (stage = 'Closed Won' AND close_date >= created_date)
           AS avg_cycle_days,
       avg(icp_score) AS avg_icp_score,
       still_open * win_rate * avg_won_deal_size / nullif(avg_cycle_days, 0) AS velocity_per_day
FROM crm_opportunities_raw
LEFT JOIN {{dim_campaigns}} USING (campaign_id)
GROUP BY channel, deal_size_tier
