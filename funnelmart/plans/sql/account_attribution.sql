-- Linear attribution after replacing each user by their account.
WITH accounts AS (FROM {{user_accounts}}), account_conversions AS (
    SELECT c.* REPLACE (account AS user_id) FROM conversion_raw c JOIN accounts USING (user_id)
    WHERE conversion_date IS NOT NULL
), account_touches AS (
    SELECT t.* REPLACE (account AS user_id)
    FROM event_touchpoints_raw t JOIN accounts USING (user_id)
)
SELECT user_id AS account, campaign_id, sum(1 / touches) AS credited_wins,
       sum(amount / touches) AS credited_revenue
FROM (
    WITH conversion_raw AS (FROM account_conversions),
         event_touchpoints_raw AS (FROM account_touches)
    FROM {{win_touches}}
)
GROUP BY ALL
