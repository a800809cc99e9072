-- Each source joined to the accounts and summed up on its own.
WITH accounts AS (FROM {{user_accounts}}), touched AS (
    SELECT account, count(DISTINCT touchpoint_id) AS touches,
           first(campaign_id ORDER BY touched_at, touchpoint_id) FILTER (campaign_id IS NOT NULL)
               AS first_touch_campaign_id
    FROM event_touchpoints_raw JOIN accounts USING (user_id) GROUP BY account
), converted AS (
    SELECT account, max(funnel_stage_order) AS furthest_stage,
           sum(revenue::DECIMAL(18, 2)) FILTER (is_closed_won) AS won
    FROM {{stg_conversions}} JOIN accounts USING (user_id) GROUP BY account
), deals AS (
    SELECT account, count(*) AS deals, sum(deal_size::DECIMAL(18, 2)) AS quoted
    FROM crm_opportunities_raw JOIN accounts USING (user_id)
    WHERE stage NOT IN ('Closed Won', 'Closed Lost') GROUP BY account
), paying AS (
    SELECT account, sum(monthly_recurring_revenue) AS paid,
           sum(monthly_recurring_revenue) FILTER (customer_status = 'At Risk') AS at_risk
    FROM {{stream_customer_status}} JOIN accounts USING (user_id)
    WHERE monthly_recurring_revenue > 0 AND customer_status IS DISTINCT FROM 'Churned'
    GROUP BY account
), active AS (
    SELECT account, count(DISTINCT user_id) AS active
    FROM product_logins_raw JOIN accounts USING (user_id)
    WHERE login_at::DATE > (SELECT max(login_at)::DATE - 30 FROM product_logins_raw)
    GROUP BY account
)
SELECT account, users, ifnull(touches, 0) AS touches, first_touch_campaign_id, furthest_stage,
       ifnull(won, 0)::DOUBLE AS won_revenue, ifnull(deals, 0) AS open_deals,
       ifnull(quoted, 0)::DOUBLE AS open_value, ifnull(paid, 0)::BIGINT AS mrr,
       ifnull(at_risk, 0)::BIGINT AS at_risk_mrr, ifnull(active, 0) AS active_users_30d
FROM (SELECT account, count(*) AS users FROM accounts GROUP BY account)
LEFT JOIN touched USING (account) LEFT JOIN converted USING (account)
LEFT JOIN deals USING (account) LEFT JOIN paying USING (account) LEFT JOIN active USING (account)
