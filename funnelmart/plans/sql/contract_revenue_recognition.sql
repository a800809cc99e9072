-- Every month of every contract.
WITH terms AS (
    FROM crm_opportunities_raw
    QUALIFY opportunity_id = min(opportunity_id) OVER (PARTITION BY conversion_id)
), contract_months AS (
    SELECT c.campaign_id, amount, ifnull(contract_start_date, conversion_date) AS start,
           unnest(range(if(contract_months > 0, contract_months, 12)))::INTEGER AS step
    FROM {{valued_conversions}} c
    LEFT JOIN terms USING (conversion_id)
    WHERE is_win AND start IS NOT NULL
)
SELECT (date_trunc('month', start) + to_months(step))::DATE AS month, campaign_id,
       count(*) FILTER (step = 0) AS contracts_started,
       sum(if(step = 0, amount, 0))::DOUBLE AS booked_revenue,
       count(*) AS running_contracts, sum(amount) / 12 AS recognized_revenue
FROM contract_months
GROUP BY ALL
