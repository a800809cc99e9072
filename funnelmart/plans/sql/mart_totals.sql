-- The rows and the control total of each mart, by the name of its job.
SELECT job, count(r.table_name) AS row_count,
       if(job = 'dim_campaigns', NULL, ifnull(sum(amount::DECIMAL(18, 2)), 0))::DOUBLE
           AS control_total
FROM (VALUES ('dim_campaigns', 'dim_campaigns'),
             ('marketing_performance', 'fct_marketing_performance'),
             ('budget_pacing', 'fct_marketing_budget_pacing'),
             ('cohort_ltv_matrix', 'fct_cohort_ltv_matrix'),
             ('mmm_features', 'fct_marketing_mmm_features')) jobs(job, table_name)
LEFT JOIN {{mart_rows}} r USING (table_name)
GROUP BY job
