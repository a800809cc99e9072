-- The dated mix rows, of which the earliest four fifths train.
SELECT date, adstock_spend_google, adstock_spend_linkedin, spend_organic, spend_email,
       impressions_google, impressions_linkedin,
       dayofweek(date) + 1 AS day_of_week, month(date) AS month, total_revenue,
       row_number() OVER (ORDER BY date) <= count(*) OVER () * 4 // 5 AS is_train
FROM {{mmm_features}}
WHERE date IS NOT NULL
