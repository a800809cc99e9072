-- Every day from the first report to the last.
SELECT date, quarter(date) AS quarter, month(date) AS month_num,
       (SELECT count(*) FROM marketing_perf_raw r WHERE r.date = days.date) AS report_rows
FROM (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
      FROM marketing_perf_raw) days
