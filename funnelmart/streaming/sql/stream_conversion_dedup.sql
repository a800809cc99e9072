-- The distinct staged conversions.
SELECT DISTINCT * FROM {{stg_conversions}}
