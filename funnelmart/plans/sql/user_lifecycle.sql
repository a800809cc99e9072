-- Each conversion with its user's first one.
SELECT conversion_id, user_id, conversion_date, conversion_type, amount::DOUBLE AS revenue,
       min(conversion_date) OVER (PARTITION BY user_id) AS acquisition_date,
       min(month) OVER (PARTITION BY user_id) AS acquisition_cohort_month,
       first_value(campaign_id) OVER in_order AS acquisition_campaign_id,
       first_value(conversion_type) OVER in_order AS acquisition_conversion_type,
       date_diff('month', acquisition_cohort_month, month) AS cohort_age_month
FROM {{valued_conversions}}
WHERE user_id IS NOT NULL
WINDOW in_order AS (
    PARTITION BY user_id
    ORDER BY conversion_date NULLS FIRST, conversion_id NULLS FIRST, campaign_id NULLS FIRST,
             conversion_type NULLS FIRST
)
