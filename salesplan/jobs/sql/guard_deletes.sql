SELECT change_seq, partner_id,
       CASE WHEN partner_id = 0 THEN 'protected' ELSE 'referenced' END AS reason
FROM distinct_changes d
WHERE op = 'D' AND (partner_id = 0 OR EXISTS (SELECT 1 FROM invoices h WHERE h.partner_id = d.partner_id))
