-- Each campaign's greatest labels.
SELECT campaign_id, max(COLUMNS(['channel', 'source_medium'])),
       max(spend_type) AS channel_spend_type
FROM {{costed_reports}}
GROUP BY ALL
