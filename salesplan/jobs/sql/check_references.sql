SELECT 'invoice_items.invoice_id' AS reference, CAST(invoice_id AS VARCHAR) AS value, count(*) AS rows
FROM invoice_items c WHERE invoice_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM invoices p WHERE p.invoice_id = c.invoice_id)
GROUP BY 2
UNION ALL
SELECT 'invoice_items.product_id', CAST(product_id AS VARCHAR), count(*) FROM invoice_items c
WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id) GROUP BY 2
UNION ALL
SELECT 'invoices.seller_id', CAST(seller_id AS VARCHAR), count(*) FROM invoices c
WHERE seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sellers p WHERE p.seller_id = c.seller_id) GROUP BY 2
UNION ALL
SELECT 'invoices.partner_id', CAST(partner_id AS VARCHAR), count(*) FROM invoices c
WHERE partner_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM partner_changes p WHERE p.partner_id = c.partner_id) GROUP BY 2
UNION ALL
SELECT 'invoices.op_version', CAST(op_code AS VARCHAR) || ' ' || strftime(op_version_at, '%Y-%m-%d %H:%M:%S.%f'), count(*)
FROM invoices c
WHERE op_code IS NOT NULL AND op_version_at IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM operation_types p WHERE p.op_code = c.op_code AND p.op_version_at = c.op_version_at)
GROUP BY 2
UNION ALL
SELECT 'products.leaf_id', CAST(leaf_id AS VARCHAR), count(*) FROM products c
WHERE leaf_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_groups p WHERE p.group_id = c.leaf_id) GROUP BY 2
UNION ALL
SELECT 'product_groups.parent_id', CAST(parent_id AS VARCHAR), count(*) FROM product_groups c
WHERE parent_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_groups p WHERE p.group_id = c.parent_id) GROUP BY 2
UNION ALL
SELECT 'plan_groups.group_id', CAST(group_id AS VARCHAR), count(*) FROM plan_groups c
WHERE group_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_groups p WHERE p.group_id = c.group_id) GROUP BY 2
UNION ALL
SELECT 'plan_sellers.seller_id', CAST(seller_id AS VARCHAR), count(*) FROM plan_sellers c
WHERE seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sellers p WHERE p.seller_id = c.seller_id) GROUP BY 2
UNION ALL
SELECT 'users.seller_id', CAST(seller_id AS VARCHAR), count(*) FROM users c
WHERE seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sellers p WHERE p.seller_id = c.seller_id) GROUP BY 2
UNION ALL
SELECT 'sessions.user_id', CAST(user_id AS VARCHAR), count(*) FROM sessions c
WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users p WHERE p.user_id = c.user_id) GROUP BY 2
