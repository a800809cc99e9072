-- Shares of 40, 20 and 40 percent for the first, middle and last touches.
SELECT month, campaign_id, sum(share) AS credited_wins, sum(share * amount) AS credited_revenue
FROM (SELECT *, CASE WHEN touches = 1 THEN 1 WHEN touches = 2 THEN 0.5
                     WHEN place IN (1, touches) THEN 0.4 ELSE 0.2 / (touches - 2) END AS share
      FROM {{win_touches}})
GROUP BY ALL
