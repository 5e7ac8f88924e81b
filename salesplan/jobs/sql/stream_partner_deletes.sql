, deleted AS (
    SELECT partner_id FROM requests WHERE action = 'partner_delete'
    UNION SELECT partner_id FROM partner_changes WHERE op = 'D'),
gone AS (SELECT partner_id FROM deleted d WHERE partner_id <> 0
         AND NOT EXISTS (SELECT 1 FROM invoices i WHERE i.partner_id = d.partner_id))
SELECT 'records' AS table_name, row_id AS row_key, g.partner_id FROM records r JOIN gone g
    ON (r.source IN ('contacts', 'visits', 'units') AND r.partner_id = g.partner_id)
    OR (r.source IN ('attachments', 'images') AND r.owner_type = 'P' AND r.owner_id = g.partner_id)
UNION ALL SELECT 'portfolios', partner_id, partner_id FROM portfolios WHERE partner_id IN (SELECT partner_id FROM gone)
UNION ALL SELECT 'sellers', seller_id, partner_id FROM sellers WHERE partner_id IN (SELECT partner_id FROM gone)
