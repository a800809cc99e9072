-- Campaign-day spend on a Hill curve around the channel's median.
SELECT *, median(nullif(spend, 0)) OVER (PARTITION BY channel) AS half_saturation,
       if(spend = 0, 0, spend ^ 2 / (spend ^ 2 + half_saturation ^ 2)) AS saturation
FROM (
    SELECT date, campaign_id, channel, greatest(sum(cost), 0)::DOUBLE AS spend
    FROM {{costed_reports}}
    WHERE date IS NOT NULL AND campaign_id IS NOT NULL AND channel IS NOT NULL
          AND spend_type <> 'Zero-Cost'
    GROUP BY ALL
)
