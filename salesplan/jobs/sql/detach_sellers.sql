, deleted AS (
    SELECT DISTINCT partner_id FROM distinct_changes d
    WHERE op = 'D' AND partner_id <> 0 AND NOT EXISTS (SELECT 1 FROM invoices h WHERE h.partner_id = d.partner_id)
)
SELECT seller_id, name, manager_id, is_active,
       CASE WHEN partner_id IN (SELECT partner_id FROM deleted) THEN 0 ELSE partner_id END AS partner_id,
       portfolio_note
FROM sellers
