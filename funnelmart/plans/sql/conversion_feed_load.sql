-- Each feed line typed, with the first field that makes it unusable.
WITH lines AS (
    SELECT feed_id, nullif(trim(COLUMNS(* EXCLUDE (feed_id, received_at)), ' '), '') AS 'text_\0'
    FROM conversion_feed_raw
)
SELECT feed_id,
       try_cast(regexp_extract(text_conversion_id, '^[0-9]+$') AS BIGINT) AS conversion_id,
       if(text_conversion_date SIMILAR TO '\d{4}-\d\d-\d\d' AND text_conversion_date >= '0001',
          try_cast(text_conversion_date AS DATE), NULL) AS conversion_date,
       try_cast(regexp_extract(text_campaign_id, '^[0-9]+$') AS BIGINT) AS campaign_id,
       text_user_id AS user_id,
       text_conversion_type AS conversion_type,
       try_cast(regexp_extract(text_revenue, '^-?\d{1,12}(\.\d\d?)?$') AS DOUBLE) AS revenue,
       CASE WHEN conversion_id IS NULL THEN 'conversion_id'
            WHEN conversion_date IS NULL THEN 'conversion_date'
            WHEN campaign_id IS NULL AND text_campaign_id IS NOT NULL THEN 'campaign_id'
            WHEN revenue IS NULL AND text_revenue IS NOT NULL THEN 'revenue'
       END AS reject_reason
FROM lines
