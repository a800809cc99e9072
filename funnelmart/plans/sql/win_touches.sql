-- Each win with every touch of its journey, or with one row of nulls if it has none.
WITH wins AS (
    SELECT *, row_number() OVER () AS win,
           (SELECT ifnull(max(conversion_date), '-infinity') FROM {{valued_conversions}} e
            WHERE e.is_win AND e.user_id = c.user_id AND e.conversion_date < c.conversion_date)
               AS previous_win
    FROM {{valued_conversions}} c
    WHERE is_win
)
SELECT win, w.user_id, month, amount, touchpoint_id,
       ifnull(t.campaign_id, w.campaign_id) AS campaign_id,
       count(*) OVER (PARTITION BY win) AS touches,
       row_number() OVER (PARTITION BY win ORDER BY touched_at, touchpoint_id) AS place
FROM wins w
LEFT JOIN (SELECT DISTINCT * FROM event_touchpoints_raw WHERE campaign_id IS NOT NULL) t
    ON t.user_id = w.user_id AND touched_at::DATE > previous_win
       AND touched_at::DATE <= conversion_date
