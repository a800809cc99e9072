-- The reported and the credited columns of the performance fact.
SELECT campaign_id, date, channel, source_medium, impressions, clicks, spend, sessions,
       total_conversions, COLUMNS('_count$'), attributed_revenue
FROM {{marketing_performance}}
