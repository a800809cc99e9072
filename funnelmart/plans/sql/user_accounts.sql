-- Each user's latest company domain.
SELECT user_id, translate(trim(company_domain, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                          'abcdefghijklmnopqrstuvwxyz') AS account
FROM crm_contacts_raw
WHERE account <> '' AND user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, contact_id DESC) = 1
