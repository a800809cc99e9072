-- Sessions of the zero-cost channels, carried over three rows.
SELECT *, COLUMNS('sessions_.*')::DOUBLE
          + lag(COLUMNS('sessions_.*'), 1, 0) OVER (ORDER BY date) / 2
          + lag(COLUMNS('sessions_.*'), 2, 0) OVER (ORDER BY date) / 4 AS 'adstock_\0'
FROM (
    SELECT date,
           ifnull(sum(sessions) FILTER (channel = 'Organic Search'), 0)::BIGINT AS sessions_organic,
           ifnull(sum(sessions) FILTER (channel = 'Email'), 0)::BIGINT AS sessions_email
    FROM marketing_perf_raw
    WHERE date IS NOT NULL
    GROUP BY date
)
