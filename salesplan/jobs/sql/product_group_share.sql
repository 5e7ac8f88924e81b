, gross_lines AS (
    SELECT DISTINCT ON (i.invoice_id, i.line_seq) i.invoice_id, i.line_seq, p.leaf_id, i.gross
    FROM invoice_items i
    JOIN invoices h ON h.invoice_id = i.invoice_id
    JOIN products p ON p.product_id = i.product_id
    WHERE h.op_code = 3200 AND h.einvoice_status = 'A'
      AND CAST(h.billed_at AS DATE) BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
),
shares AS (
    SELECT leaf_id AS group_id,
           round(100 * sum(gross) / (SELECT sum(gross) FROM gross_lines), 4) AS share_pct
    FROM gross_lines GROUP BY leaf_id
),
zeros AS (
    SELECT group_id, 0 AS share_pct FROM product_groups
    WHERE is_analytic = 'S' AND is_active = 'S' AND group_id NOT IN (0, 60000000) AND parent_id IS NOT NULL
      AND NOT (CAST(parent_id AS VARCHAR) LIKE '50%' OR CAST(parent_id AS VARCHAR) LIKE '90%'
               OR CAST(parent_id AS VARCHAR) LIKE '91%' OR CAST(parent_id AS VARCHAR) LIKE '92%'
               OR CAST(parent_id AS VARCHAR) LIKE '93%' OR CAST(parent_id AS VARCHAR) LIKE '94%'
               OR CAST(parent_id AS VARCHAR) LIKE '95%' OR CAST(parent_id AS VARCHAR) LIKE '96%'
               OR CAST(parent_id AS VARCHAR) LIKE '97%' OR CAST(parent_id AS VARCHAR) LIKE '98%')
),
combined AS (
    SELECT group_id, CAST(sum(share_pct) AS DECIMAL(38, 4)) AS share_pct
    FROM (SELECT * FROM shares UNION ALL SELECT * FROM zeros) GROUP BY group_id
)
SELECT c.group_id, g.name AS group_name, (SELECT q.name FROM product_groups q WHERE q.group_id = g.parent_id) AS parent_name,
       c.share_pct, '06/2024' AS period
FROM combined c LEFT JOIN product_groups g ON g.group_id = c.group_id
