-- first contact per tenant and normalised primary email, with how many others share it
SELECT account, email_key, arg_min(contact_id, (updated_at, contact_id)) AS contact_id, count(*) - 1 AS dropped
FROM (SELECT account, contact_id, updated_at, lower(trim(emails[1].email)) AS email_key FROM crm_contacts)
WHERE email_key IS NOT NULL AND email_key <> '' GROUP BY account, email_key
