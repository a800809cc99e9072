-- Runs of consecutive days with the same alert.
WITH days AS (
    FROM {{budget_pacing}}
    WHERE date IS NOT NULL AND campaign_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY campaign_id, date ORDER BY channel DESC NULLS LAST) = 1
), marked AS (
    SELECT *, lag((date + 1, pacing_status_alert)) OVER (
                  PARTITION BY campaign_id, budget_month ORDER BY date
              ) IS DISTINCT FROM (date, pacing_status_alert) AS opens
    FROM days
), runs AS (
    SELECT *, max(if(opens, date, NULL)) OVER (PARTITION BY campaign_id ORDER BY date) AS start_date
    FROM marked
)
SELECT campaign_id, start_date, max(date) AS end_date, count(*) AS days, pacing_status_alert,
       max(abs(budget_variance_amount)) AS peak_variance,
       arg_max(budget_variance_amount, date) AS closing_variance
FROM runs
WHERE pacing_status_alert LIKE '%PACING%'
GROUP BY ALL
