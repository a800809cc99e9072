-- Conversions that have both keys, with their place in the funnel.
SELECT * EXCLUDE (loaded_at) REPLACE (ifnull(revenue, 0) AS revenue),
       conversion_type IS NOT DISTINCT FROM 'Closed Won' AS is_closed_won,
       list_position(['MQL', 'Demo Request', 'Trial Sign-up', 'Closed Won'],
                     conversion_type)::BIGINT AS funnel_stage_order
FROM conversion_raw
WHERE conversion_id IS NOT NULL AND conversion_date IS NOT NULL
