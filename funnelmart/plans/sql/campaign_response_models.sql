-- One regression line per campaign and channel.
WITH spent AS (
    SELECT campaign_id, channel, date, sum(cost) AS cost
    FROM {{costed_reports}}
    WHERE channel IN ('LinkedIn Ads', 'Google Ads')
    GROUP BY ALL
), observations AS (
    SELECT d.campaign_id, d.channel,
           sum(e.cost * if(d.channel = 'LinkedIn Ads', [1, 0.70, 0.49],
                           [1, 0.60, 0.36])[d.date - e.date + 1])::DOUBLE AS x,
           (SELECT count(*) FROM conversion_raw c
            WHERE c.campaign_id = d.campaign_id AND conversion_date = d.date) AS y
    FROM spent d
    JOIN spent e ON e.campaign_id = d.campaign_id AND e.channel = d.channel
                    AND e.date BETWEEN d.date - 2 AND d.date
    GROUP BY d.campaign_id, d.channel, d.date
), fits AS (
    SELECT campaign_id, channel, count(*) AS days, avg(y) AS mean,
           count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 AS varies,
           regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r2
    FROM observations
    GROUP BY ALL
)
SELECT campaign_id, channel, days, if(varies, slope, 0) AS slope,
       if(varies, intercept, mean) AS intercept, if(varies, r2, NULL) AS r2
FROM fits
WHERE days >= 28
