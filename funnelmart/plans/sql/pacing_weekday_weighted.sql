-- Running spend against a target weighted by earlier spend on each weekday.
WITH days AS (
    SELECT date, month, campaign_id, channel, sum(cost) AS cost
    FROM {{costed_reports}}
    WHERE date IS NOT NULL AND campaign_id IS NOT NULL AND channel IS NOT NULL
          AND spend_type = 'Paid'
    GROUP BY ALL
), channel_days AS (
    SELECT channel, month, date, (sum(cost) * 100)::HUGEINT AS pence FROM days GROUP BY ALL
), calendar AS (
    SELECT DISTINCT channel, month, month + unnest(range(day(last_day(month))))::INTEGER AS date
    FROM channel_days
), history AS (
    SELECT c.*, greatest(0, (SELECT sum(pence) FROM channel_days h
                             WHERE h.channel = c.channel AND h.date < c.month
                                   AND dayofweek(h.date) = dayofweek(c.date))) AS pence
    FROM calendar c
), weights AS (
    SELECT *, if(max(pence) OVER (PARTITION BY channel, month) = 0, 1, pence) AS weight FROM history
), shares AS (
    SELECT channel, date, sum(weight) OVER (PARTITION BY channel, month ORDER BY date) AS part,
           sum(weight) OVER (PARTITION BY channel, month) AS whole
    FROM weights
), paced AS (
    SELECT d.date, d.campaign_id, d.channel, part / whole AS expected_share,
           round(ifnull(monthly_allocated_budget, 0) * 100)::HUGEINT AS budget,
           sign(budget) * ((2 * abs(budget) * part + whole) // (2 * whole)) AS target,
           (sum(cost) OVER (PARTITION BY d.campaign_id, month ORDER BY d.date) * 100)::HUGEINT
               AS spent
    FROM days d
    JOIN shares USING (channel, date)
    LEFT JOIN campaign_budgets_dim b ON b.campaign_id = d.campaign_id AND b.budget_month = d.month
)
SELECT date, campaign_id, channel, expected_share, target / 100 AS weighted_target,
       spent / 100 AS cumulative_mtd_spend,
       CASE WHEN 100 * spent > 115 * target THEN 'OVERPACING (High Burn)'
            WHEN 100 * spent < 85 * target THEN 'UNDERPACING (Stalled)'
            ELSE 'OPTIMAL' END AS pacing_status_alert
FROM paced
