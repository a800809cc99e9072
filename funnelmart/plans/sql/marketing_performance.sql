-- The performance fact.
SELECT * EXCLUDE (is_new_row, new_conversions) FROM {{performance_incremental_refresh}}
