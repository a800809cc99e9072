-- Dated spend reports with zeros for unreported measures.
SELECT date, campaign_id, channel, source_medium,
       ifnull(COLUMNS('^(impressions|clicks|spend|sessions)$'), 0) AS '\1',
       ifnull(channel NOT IN ('Organic Search', 'Email'), true) AS is_paid_channel
FROM marketing_perf_raw
WHERE date IS NOT NULL
