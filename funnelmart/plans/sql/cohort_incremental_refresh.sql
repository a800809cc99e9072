-- The cohort matrix, with each cell's users before the rows loaded from June 2025 on.
WITH all_conversions AS (FROM conversion_raw), earlier AS (
    WITH conversion_raw AS (FROM all_conversions WHERE loaded_at < '2025-06-01')
    FROM {{cohort_ltv_matrix}}
)
SELECT m.*, e.active_users_in_period AS previous_active_users
FROM {{cohort_ltv_matrix}} m
LEFT JOIN earlier e
    ON (e.acquisition_cohort_month, e.acquisition_campaign_id, e.cohort_age_month)
       IS NOT DISTINCT FROM
       (m.acquisition_cohort_month, m.acquisition_campaign_id, m.cohort_age_month)
