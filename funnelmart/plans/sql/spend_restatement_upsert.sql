-- The latest report of each campaign-day.
SELECT *, count(DISTINCT loaded_at) OVER reports AS versions,
       min(loaded_at) OVER reports AS first_loaded_at
FROM marketing_perf_raw
WHERE date IS NOT NULL AND campaign_id IS NOT NULL
WINDOW reports AS (PARTITION BY date, campaign_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY date, campaign_id
    ORDER BY loaded_at DESC, channel DESC, source_medium DESC, impressions DESC, clicks DESC,
             spend DESC, sessions DESC
)
