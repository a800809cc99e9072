-- The rows and the control total of each mart and month.
SELECT table_name, date_trunc('month', date)::DATE AS month, count(*) AS row_count,
       sum(amount::DECIMAL(18, 2))::DOUBLE AS control_total
FROM {{mart_rows}}
GROUP BY ALL
