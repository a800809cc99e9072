-- One wide row per date, with three rows of adstock.
WITH shares AS (
    SELECT date, suffix, attributed_revenue::DECIMAL(18, 2) AS revenue,
           if(channel LIKE pattern, spend::DECIMAL(18, 2), 0) AS spend,
           if(channel LIKE pattern, impressions, 0) AS impressions
    FROM {{marketing_performance}},
         (VALUES ('linkedin', 'LinkedIn Ads'), ('google', 'Google Ads'),
                 ('organic', 'Organic Search'), ('email', 'Email%'), ('events', 'Events'))
             channels(suffix, pattern)
), days AS (
    SELECT date, any_value(revenue) AS revenue,
           map(list(suffix), list(spend)) AS spend, map(list(suffix), list(seen)) AS seen,
           map(list(suffix), list(adstock)) AS adstock
    FROM (
        SELECT date, suffix, sum(revenue) AS revenue, sum(spend)::DOUBLE AS spend,
               sum(impressions)::BIGINT AS seen,
               round(sum(spend)
                     + if(suffix = 'linkedin', 0.70, 0.60) * lag(sum(spend), 1, 0) OVER series
                     + if(suffix = 'linkedin', 0.49, 0.36) * lag(sum(spend), 2, 0) OVER series,
                     2)::DOUBLE AS adstock
        FROM shares
        GROUP BY date, suffix
        WINDOW series AS (PARTITION BY suffix ORDER BY date NULLS FIRST)
    )
    GROUP BY date
)
SELECT date,
       spend['linkedin'] AS spend_linkedin, spend['google'] AS spend_google,
       spend['organic'] AS spend_organic, spend['email'] AS spend_email,
       spend['events'] AS spend_events,
       seen['linkedin'] AS impressions_linkedin, seen['google'] AS impressions_google,
       seen['organic'] AS impressions_organic, seen['email'] AS impressions_email,
       seen['events'] AS impressions_events,
       revenue::DOUBLE AS total_revenue,
       adstock['linkedin'] AS adstock_spend_linkedin, adstock['google'] AS adstock_spend_google
FROM days
