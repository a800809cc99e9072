-- Equal shares for all touches of a journey.
SELECT month, campaign_id, sum(1 / touches) AS credited_wins,
       sum(amount / touches) AS credited_revenue
FROM {{win_touches}}
GROUP BY ALL
