-- (lead_id, key) pairs seen in more than one row
SELECT lead_id, key, count(*) AS rows FROM lead_fields
WHERE lead_id IS NOT NULL AND key IS NOT NULL GROUP BY lead_id, key HAVING count(*) > 1
