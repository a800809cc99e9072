-- One row per user of the lifecycle table.
SELECT user_id, COLUMNS('^acquisition_'), count(*) AS conversions,
       sum(if(conversion_type = 'Closed Won', revenue, 0)::DECIMAL(18, 2))::DOUBLE
           AS closed_won_revenue
FROM {{user_lifecycle}}
GROUP BY ALL
