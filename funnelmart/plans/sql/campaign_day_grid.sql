-- Every day of each campaign's flight.
WITH days AS (
    SELECT campaign_id, min(date) AS launch, unnest(range(max(date) - min(date) + 1)) AS step
    FROM marketing_perf_raw
    WHERE campaign_id IS NOT NULL
    GROUP BY campaign_id
)
SELECT d.campaign_id, launch + step::INTEGER AS date, step + 1 AS flight_day,
       count(r.date) AS report_rows, count(r.date) = 0 AS is_gap,
       ifnull(sum(impressions), 0)::BIGINT AS impressions,
       ifnull(sum(clicks), 0)::BIGINT AS clicks,
       ifnull(sum(cost), 0)::DOUBLE AS spend,
       ifnull(sum(sessions), 0)::BIGINT AS sessions
FROM days d
LEFT JOIN {{costed_reports}} r ON r.campaign_id = d.campaign_id AND r.date = launch + step::INTEGER
GROUP BY d.campaign_id, launch, step
