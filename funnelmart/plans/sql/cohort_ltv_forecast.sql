-- Each cohort's won revenue by age, completed from the observed cohorts of its channel.
WITH events AS (FROM {{channel_cohort_events}}), ages AS (
    SELECT cohort_month, channel, count(DISTINCT user_id) AS cohort_users,
           unnest(range((SELECT date_diff('month', min(month), max(month)) FROM events) + 1))
               AS age_month
    FROM events GROUP BY cohort_month, channel
), cells AS (
    SELECT *,
           cohort_month + to_months(age_month::INT) < (SELECT max(month) FROM events) is_observed,
           (SELECT ifnull(sum(won_amount), 0)::DOUBLE FROM events e
            WHERE e.cohort_month = a.cohort_month AND e.channel IS NOT DISTINCT FROM a.channel
                  AND e.age = a.age_month) AS won
    FROM ages a
), completed AS (
    SELECT cohort_month, channel, age_month, cohort_users, is_observed,
           if(is_observed, won, cohort_users * ifnull(
               sum(won) FILTER (is_observed) OVER peers
               / sum(cohort_users) FILTER (is_observed) OVER peers, 0)) AS won_revenue
    FROM cells
    WINDOW peers AS (PARTITION BY channel, age_month)
)
SELECT *, sum(won_revenue) OVER (PARTITION BY cohort_month, channel ORDER BY age_month)
          / cohort_users AS ltv_per_user
FROM completed
