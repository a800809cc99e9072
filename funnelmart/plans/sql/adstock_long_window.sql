-- Each day of a series with the decayed spend of the 56 days up to it.
WITH spent AS (
    SELECT campaign_id, channel, date, sum(cost)::DOUBLE AS cost,
           if(channel = 'LinkedIn Ads', 0.7, 0.6)::DOUBLE AS decay
    FROM {{costed_reports}}
    WHERE channel IN ('LinkedIn Ads', 'Google Ads') AND date IS NOT NULL AND campaign_id IS NOT NULL
    GROUP BY campaign_id, channel, date
), days AS (
    SELECT campaign_id, channel,
           unnest(generate_series(min(date), max(date) + 55, INTERVAL 1 DAY))::DATE AS date
    FROM spent
    GROUP BY campaign_id, channel
)
SELECT d.*, sum(if(s.date = d.date, cost, 0)) AS spend,
       sum(if(d.date - s.date < 28, cost * decay ^ (d.date - s.date), 0)) AS adstock_28d,
       ifnull(sum(cost * decay ^ (d.date - s.date)), 0) AS adstock_56d
FROM days d
LEFT JOIN spent s ON s.campaign_id = d.campaign_id AND s.channel = d.channel
                     AND s.date BETWEEN d.date - 55 AND d.date
GROUP BY ALL
