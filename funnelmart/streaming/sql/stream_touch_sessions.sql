-- Each user's touches, cut wherever more than 30 minutes pass.
WITH marked AS (
    SELECT *, ifnull(touched_at - lag(touched_at) OVER in_time > INTERVAL 30 MINUTE, true) AS opens
    FROM (SELECT DISTINCT * FROM event_touchpoints_raw WHERE user_id IS NOT NULL)
    WINDOW in_time AS (PARTITION BY user_id ORDER BY touched_at, touchpoint_id)
), sessions AS (
    SELECT *, max(if(opens, touched_at, NULL)) OVER (PARTITION BY user_id ORDER BY touched_at)
                  AS session_start
    FROM marked
)
SELECT user_id, session_start, max(touched_at) AS session_end, count(*) AS touches,
       max(campaign_id) FILTER (opens) AS entry_campaign_id,
       max(landing_url) FILTER (opens) AS entry_url
FROM sessions
GROUP BY ALL
