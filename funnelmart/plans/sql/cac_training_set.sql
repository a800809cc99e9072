-- Paid campaign-days below the outlier limit, with their date's features.
SELECT date, campaign_id, adstock_spend_linkedin, adstock_spend_google, spend_email, spend_events,
       dayofweek(date) + 1 AS day_of_week, month(date) AS month_of_year, quarter(date) AS quarter,
       date - DATE '1970-01-01' AS split_date, cac,
       5 * count(*) OVER (ORDER BY date) <= 4 * count(*) OVER () AS is_train
FROM {{marketing_performance}}
JOIN {{mmm_features}} USING (date)
WHERE cac < 50000
