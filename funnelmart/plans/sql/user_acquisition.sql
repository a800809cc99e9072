-- One row per user of the lifecycle table.
SELECT DISTINCT user_id, COLUMNS('^acquisition_') FROM {{user_lifecycle}}
