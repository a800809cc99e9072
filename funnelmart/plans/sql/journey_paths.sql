-- The hundred most frequent channel sequences of winning journeys.
WITH steps AS (
    SELECT win, amount, touches, place, ifnull(channel, 'Unknown') AS name
    FROM {{win_touches}}
    LEFT JOIN {{dim_campaigns}} USING (campaign_id)
    WHERE touchpoint_id IS NOT NULL
    QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY win ORDER BY place)
), journeys AS (
    SELECT win, amount, touches, string_agg(name, ' > ' ORDER BY place) AS path
    FROM steps
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY count(*) DESC, path) AS rank, path, count(*) AS wins,
       sum(amount)::DOUBLE AS revenue, avg(touches) AS mean_touches
FROM journeys
GROUP BY path
QUALIFY rank <= 100
