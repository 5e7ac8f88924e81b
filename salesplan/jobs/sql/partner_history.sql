SELECT c.partner_id, c.change_seq, c.after.legal_name AS legal_name, c.after.tax_number AS tax_number,
       c.after.city_id AS city_id, c.after.flex_balance AS flex_balance, c.after.allows_cut AS allows_cut,
       c.changed_at AS valid_from,
       (SELECT n.changed_at FROM distinct_changes n WHERE n.partner_id = c.partner_id AND n.change_seq > c.change_seq
        ORDER BY n.change_seq LIMIT 1) AS valid_to,
       NOT EXISTS (SELECT 1 FROM distinct_changes n WHERE n.partner_id = c.partner_id AND n.change_seq > c.change_seq)
           AS is_current
FROM distinct_changes c WHERE c.op IN ('I', 'U')
