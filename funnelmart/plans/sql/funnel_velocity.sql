-- Days from each funnel stage to each later one.
WITH stages(stage, place) AS (
    VALUES ('MQL', 1), ('Demo Request', 2), ('Trial Sign-up', 3), ('Closed Won', 4)
), reached AS (
    SELECT user_id, stage, place, min(conversion_date) AS day,
           min(min(month)) OVER (PARTITION BY user_id) AS cohort_month
    FROM {{valued_conversions}}
    JOIN stages ON stage = conversion_type
    WHERE user_id IS NOT NULL AND conversion_date IS NOT NULL
    GROUP BY user_id, stage, place
)
SELECT a.cohort_month, a.stage AS from_stage, s.stage AS to_stage, count(*) AS users_entered,
       count(b.day) AS users_advanced, count(b.day) / count(*) AS advance_rate,
       avg(b.day - a.day) AS mean_days, median(b.day - a.day) AS median_days
FROM reached a
JOIN stages s ON s.place > a.place
LEFT JOIN reached b ON b.user_id = a.user_id AND b.stage = s.stage AND b.day >= a.day
GROUP BY ALL
