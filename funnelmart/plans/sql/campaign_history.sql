-- Runs of equal labels per campaign, with the conversions dated within each.
WITH changes AS (
    SELECT campaign_id, channel, source_medium, date
    FROM {{spend_restatement_upsert}}
    QUALIFY [channel, source_medium] IS DISTINCT FROM
            lag([channel, source_medium]) OVER (PARTITION BY campaign_id ORDER BY date)
), versions AS (
    SELECT campaign_id, row_number() OVER in_time AS version, channel, source_medium,
           date AS valid_from, lead(date) OVER in_time AS valid_to
    FROM changes
    WINDOW in_time AS (PARTITION BY campaign_id ORDER BY date)
)
SELECT v.*, valid_to IS NULL AS is_current, count(c.campaign_id) AS conversions,
       ifnull(sum(won_amount), 0)::DOUBLE AS closed_won_revenue
FROM versions v
LEFT JOIN {{valued_conversions}} c
    ON c.campaign_id = v.campaign_id AND conversion_date >= valid_from
       AND conversion_date < ifnull(valid_to, 'infinity')
GROUP BY ALL
