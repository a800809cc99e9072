-- The dashboard's columns, numbered from the newest day.
SELECT row_number() OVER (
           ORDER BY date DESC NULLS LAST, campaign_id NULLS FIRST, channel NULLS FIRST,
                    source_medium NULLS FIRST, analytical_spend
       ) AS position,
       date, campaign_id, channel, source_medium, analytical_spend, total_conversions,
       attributed_revenue, cac, roas
FROM {{marketing_performance}}
