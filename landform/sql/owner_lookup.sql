-- owner label per deal record: owner name, else user name, else 'ID <id>'; null owner id gives null
SELECT d.record_id, d.owner_id,
       CASE WHEN d.owner_id IS NULL THEN NULL
            WHEN u.owner_name IS NOT NULL AND trim(u.owner_name) <> '' THEN u.owner_name
            WHEN u.user_name IS NOT NULL AND trim(u.user_name) <> '' THEN u.user_name
            ELSE 'ID ' || CAST(d.owner_id AS VARCHAR) END AS owner
FROM crm_deals d LEFT JOIN crm_users u ON d.owner_id = u.user_id
