-- Retention and lifetime value by acquisition month, campaign and age.
WITH tagged AS (
    SELECT *, min(month) OVER (PARTITION BY user_id) AS cohort,
           first_value(campaign_id) OVER (
               PARTITION BY user_id
               ORDER BY conversion_date NULLS FIRST, conversion_id NULLS FIRST,
                        campaign_id NULLS FIRST
           ) AS origin
    FROM {{valued_conversions}}
    WHERE user_id IS NOT NULL
), sized AS (
    SELECT *, if(cohort IS NULL OR origin IS NULL, NULL,
                 count(DISTINCT user_id) OVER (PARTITION BY cohort, origin)) AS size
    FROM tagged
), cells AS (
    SELECT cohort, origin, size, date_diff('month', cohort, month) AS age,
           count(DISTINCT user_id) AS active, count(*) FILTER (is_win) AS wins,
           (sum(amount) * 100)::HUGEINT AS pence, (sum(won_amount) * 100)::HUGEINT AS won_pence
    FROM sized
    GROUP BY ALL
)
SELECT cohort AS acquisition_cohort_month,
       origin AS acquisition_campaign_id,
       (SELECT max(channel) FROM marketing_perf_raw WHERE campaign_id = origin)
           AS acquisition_channel,
       age AS cohort_age_month,
       size AS total_cohort_users,
       active AS active_users_in_period,
       round(1e4 * active / size) / 100 AS retention_rate_pct,
       pence / 100 AS gross_period_revenue,
       won_pence / 100 AS period_closed_won_revenue,
       wins AS period_closed_won_count,
       sum(pence) OVER so_far / 100 AS cumulative_cohort_revenue,
       round(sum(pence) OVER so_far / size) / 100 AS cumulative_per_user_ltv,
       round(sum(won_pence) OVER so_far / size) / 100 AS cumulative_closed_won_ltv_per_user
FROM cells
WINDOW so_far AS (PARTITION BY cohort, origin ORDER BY age NULLS FIRST)
