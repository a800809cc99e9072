-- The same table as the batch job's.
FROM {{daily_funnel}}
