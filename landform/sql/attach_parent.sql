-- deal records whose contact exists, with the contact's name and account
SELECT d.record_id, d.deal_id, d.contact_id, c.name AS contact_name, c.account AS contact_account
FROM crm_deals d JOIN crm_contacts c ON d.contact_id = c.contact_id
WHERE d.contact_id IS NOT NULL AND d.contact_id <> ''
