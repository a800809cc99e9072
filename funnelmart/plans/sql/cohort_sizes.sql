-- Users by acquisition month and campaign.
SELECT acquisition_cohort_month, acquisition_campaign_id, count(*) AS total_cohort_users
FROM {{user_acquisition}}
GROUP BY ALL
