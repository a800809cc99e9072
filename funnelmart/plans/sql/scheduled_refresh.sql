-- The totals of the marts if they were rebuilt before 1 June 2025, after that day, and at the end.
WITH all_reports AS (FROM marketing_perf_raw), all_conversions AS (FROM conversion_raw),
     all_budgets AS (FROM campaign_budgets_dim)
SELECT 1::BIGINT AS run, * FROM (
    WITH marketing_perf_raw AS (FROM all_reports WHERE loaded_at < '2025-06-01'),
         conversion_raw AS (FROM all_conversions WHERE loaded_at < '2025-06-01'),
         campaign_budgets_dim AS (FROM all_budgets WHERE budget_month < '2025-06-01')
    FROM {{mart_totals}}
)
UNION ALL SELECT 2, * FROM (
    WITH marketing_perf_raw AS (FROM all_reports WHERE loaded_at < '2025-06-02'),
         conversion_raw AS (FROM all_conversions WHERE loaded_at < '2025-06-02')
    FROM {{mart_totals}}
)
UNION ALL SELECT 3, * FROM {{mart_totals}}
