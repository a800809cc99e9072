-- Days whose drop-off rate is more than a quarter above that of the 28 days before.
WITH days AS (
    SELECT date, campaign_id, sum(clicks) AS clicks, sum(greatest(clicks - sessions, 0)) AS lost
    FROM marketing_perf_raw
    WHERE date IS NOT NULL AND campaign_id IS NOT NULL AND clicks - sessions IS NOT NULL
    GROUP BY ALL
)
SELECT d.date, d.campaign_id, d.clicks::BIGINT AS clicks, d.lost::BIGINT AS dropoff_volume,
       d.lost / d.clicks AS dropoff_rate, sum(b.clicks)::BIGINT AS baseline_clicks,
       sum(b.lost) / sum(b.clicks) AS baseline_rate
FROM days d
JOIN days b ON b.campaign_id = d.campaign_id AND b.date BETWEEN d.date - 28 AND d.date - 1
WHERE d.clicks >= 20
GROUP BY d.date, d.campaign_id, d.clicks, d.lost
HAVING sum(b.clicks) >= 100
       AND 4 * (d.lost * sum(b.clicks) - sum(b.lost) * d.clicks) > d.clicks * sum(b.clicks)
