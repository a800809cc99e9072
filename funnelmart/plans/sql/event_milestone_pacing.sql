-- Spend between one planned payment and the next.
WITH payments AS (
    SELECT campaign_id, due_date, count(*) AS milestones,
           ifnull(sum(planned_amount::DECIMAL(18, 2)), 0) AS planned,
           if(row_number() OVER in_time = 1, DATE '-infinity', due_date) AS since,
           lead(due_date, 1, DATE 'infinity') OVER in_time AS until
    FROM event_milestones_raw
    WHERE due_date IS NOT NULL
    GROUP BY campaign_id, due_date
    WINDOW in_time AS (PARTITION BY campaign_id ORDER BY due_date)
), spent AS (
    SELECT *, (SELECT ifnull(sum(cost), 0) FROM {{costed_reports}} r
               WHERE r.campaign_id = p.campaign_id AND date >= since AND date < until) AS actual
    FROM payments p
), running AS (
    SELECT *, sum(planned) OVER so_far AS planned_so_far, sum(actual) OVER so_far AS actual_so_far
    FROM spent
    WINDOW so_far AS (PARTITION BY campaign_id ORDER BY due_date)
)
SELECT campaign_id, due_date, milestones, planned::DOUBLE AS planned_amount,
       actual::DOUBLE AS actual_spend, planned_so_far::DOUBLE AS cumulative_planned,
       actual_so_far::DOUBLE AS cumulative_actual,
       CASE WHEN actual_so_far > 1.40 * planned_so_far THEN 'OVERPACING (High Burn)'
            WHEN actual_so_far < 0.60 * planned_so_far THEN 'UNDERPACING (Stalled)'
            ELSE 'OPTIMAL (Bursty Channel)' END AS pacing_status_alert
FROM running
