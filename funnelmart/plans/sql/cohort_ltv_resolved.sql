-- The cohort matrix after replacing each user by their person.
WITH resolved AS (
    SELECT c.* REPLACE (person_id AS user_id)
    FROM conversion_raw c JOIN {{identity_resolution}} USING (user_id)
)
FROM (WITH conversion_raw AS (FROM resolved) FROM {{cohort_ltv_matrix}})
