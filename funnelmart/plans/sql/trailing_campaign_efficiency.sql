-- Spend and wins in the calendar days up to each reported campaign-day.
SELECT d.date, d.campaign_id, s.*, w.*,
       spend_28d / nullif(wins_28d, 0) AS cac_28d, revenue_28d / nullif(spend_28d, 0) AS roas_28d
FROM (SELECT DISTINCT date, campaign_id FROM marketing_perf_raw
      WHERE date IS NOT NULL AND campaign_id IS NOT NULL) d,
     LATERAL (
         SELECT sum(if(r.date > d.date - 7, cost, 0)) / 7 AS avg_spend_7d,
                sum(cost)::DOUBLE AS spend_28d
         FROM {{costed_reports}} r
         WHERE r.campaign_id = d.campaign_id AND r.date BETWEEN d.date - 27 AND d.date
     ) s,
     LATERAL (
         SELECT count(*) AS wins_28d, ifnull(sum(amount), 0)::DOUBLE AS revenue_28d
         FROM {{valued_conversions}} c
         WHERE is_win AND c.campaign_id = d.campaign_id
               AND conversion_date BETWEEN d.date - 27 AND d.date
     ) w
