-- Dated conversions with their user's acquisition month and channel.
SELECT e.*, date_diff('month', cohort_month, month) AS age, c.channel
FROM (
    SELECT *, min(month) OVER (PARTITION BY user_id) AS cohort_month,
           first_value(campaign_id) OVER (
               PARTITION BY user_id
               ORDER BY conversion_date, conversion_id NULLS FIRST, campaign_id NULLS FIRST
           ) AS origin
    FROM {{valued_conversions}}
    WHERE user_id IS NOT NULL AND conversion_date IS NOT NULL
) e
LEFT JOIN {{dim_campaigns}} c ON c.campaign_id = e.origin
