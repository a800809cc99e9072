-- Conversions with exact, never null amounts.
SELECT *,
       date_trunc('month', conversion_date)::DATE AS month,
       conversion_type IS NOT DISTINCT FROM 'Closed Won' AS is_win,
       ifnull(revenue, 0)::DECIMAL(18, 2) AS amount,
       if(is_win, amount, 0) AS won_amount
FROM conversion_raw
