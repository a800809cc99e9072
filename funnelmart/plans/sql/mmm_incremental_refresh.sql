-- The mix features, with each date's revenue before the rows loaded from June 2025 on.
WITH all_reports AS (FROM marketing_perf_raw), all_conversions AS (FROM conversion_raw),
earlier AS (
    WITH marketing_perf_raw AS (FROM all_reports WHERE loaded_at < '2025-06-01'),
         conversion_raw AS (FROM all_conversions WHERE loaded_at < '2025-06-01')
    FROM {{mmm_features}}
)
SELECT m.*, e.total_revenue AS previous_total_revenue
FROM {{mmm_features}} m
LEFT JOIN earlier e ON e.date IS NOT DISTINCT FROM m.date
