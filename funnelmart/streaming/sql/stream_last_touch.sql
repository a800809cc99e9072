-- The latest of each conversion's touches within 30 days.
SELECT c.*, touchpoint_id, touched_at, t.campaign_id AS touch_campaign_id
FROM (SELECT DISTINCT conversion_id, conversion_date, user_id FROM {{stg_conversions}}
      WHERE user_id IS NOT NULL) c
LEFT JOIN event_touchpoints_raw t
    ON t.user_id = c.user_id AND t.campaign_id IS NOT NULL
       AND touched_at::DATE BETWEEN conversion_date - 30 AND conversion_date
QUALIFY 1 = row_number() OVER (
    PARTITION BY conversion_id, conversion_date, c.user_id
    ORDER BY touched_at DESC, touchpoint_id DESC
)
