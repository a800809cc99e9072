-- Spend reports with an exact, never null cost and their spend type.
SELECT *,
       ifnull(spend, 0)::DECIMAL(18, 2) AS cost,
       date_trunc('month', date)::DATE AS month,
       ifnull(
           MAP {'Organic Search': 'Zero-Cost', 'Email': 'Zero-Cost', 'Events': 'Bursty'}[channel],
           'Paid'
       ) AS spend_type
FROM marketing_perf_raw
