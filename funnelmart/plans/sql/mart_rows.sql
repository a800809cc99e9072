-- Every row of the five marts, with its date and the amount by which it is checked.
SELECT 'dim_campaigns' AS table_name, NULL::DATE AS date, NULL::DOUBLE AS amount
FROM {{dim_campaigns}}
UNION ALL SELECT 'fct_marketing_performance', date, attributed_revenue
FROM {{marketing_performance}}
UNION ALL SELECT 'fct_marketing_budget_pacing', date, daily_actual_spend FROM {{budget_pacing}}
UNION ALL SELECT 'fct_marketing_mmm_features', date, total_revenue FROM {{mmm_features}}
UNION ALL SELECT 'fct_cohort_ltv_matrix', acquisition_cohort_month, gross_period_revenue
FROM {{cohort_ltv_matrix}}
