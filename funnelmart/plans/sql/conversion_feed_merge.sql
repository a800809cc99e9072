-- The latest version of each conversion, from the source or the feed.
WITH versions AS (
    SELECT * RENAME (loaded_at AS version_at) FROM conversion_raw WHERE conversion_id IS NOT NULL
    UNION ALL BY NAME
    SELECT t.*, f.received_at AS version_at
    FROM {{conversion_feed_load}} t
    JOIN conversion_feed_raw f USING (feed_id)
    WHERE reject_reason IS NULL
)
SELECT conversion_id, conversion_date, campaign_id, user_id, conversion_type, revenue, version_at,
       CASE WHEN feed_id IS NULL THEN 'kept'
            WHEN bool_or(feed_id IS NULL) OVER (PARTITION BY conversion_id) THEN 'updated'
            ELSE 'inserted'
       END AS outcome
FROM versions
QUALIFY 1 = row_number() OVER (
    PARTITION BY conversion_id
    ORDER BY version_at DESC, feed_id DESC, conversion_date DESC, campaign_id DESC, user_id DESC,
             conversion_type DESC, revenue DESC
)
