-- Everyone whom a user can reach through shared emails and devices.
WITH RECURSIVE claims AS (
    SELECT user_id, 'email' AS kind,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS value
    FROM crm_contacts_raw
    UNION SELECT user_id, 'device', trim(device_id, ' ') FROM crm_contacts_raw
), links AS (
    SELECT DISTINCT a.user_id AS here, b.user_id AS there
    FROM claims a JOIN claims b USING (kind, value)
    WHERE value <> '' AND a.user_id <> b.user_id
), reach(user_id, reached) AS (
    SELECT user_id, user_id
    FROM (SELECT user_id FROM crm_contacts_raw UNION SELECT user_id FROM conversion_raw)
    WHERE user_id IS NOT NULL
    UNION
    SELECT user_id, there FROM reach JOIN links ON here = reached
)
SELECT user_id, min(reached) AS person_id, count(*) AS person_users FROM reach GROUP BY user_id
