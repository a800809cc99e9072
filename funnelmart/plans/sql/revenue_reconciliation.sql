-- Won revenue by the number of reports that credit it.
WITH wins AS (
    SELECT month, amount,
           (SELECT count(*) FROM marketing_perf_raw r
            WHERE r.date = c.conversion_date AND r.campaign_id = c.campaign_id) AS reports
    FROM {{valued_conversions}} c
    WHERE is_win
)
SELECT month, count(*) AS source_wins, sum(amount)::DOUBLE AS source_revenue,
       count(*) FILTER (reports = 0) AS dropped_wins,
       sum(if(reports = 0, amount, 0))::DOUBLE AS dropped_revenue,
       sum(amount * greatest(reports - 1, 0))::DOUBLE AS repeated_revenue,
       sum(amount * reports)::DOUBLE AS attributed_revenue
FROM wins
GROUP BY ALL
