, classed_versions AS (
    SELECT DISTINCT ON (op_code, op_version_at) op_code, op_version_at,
           (op_code = 3200 AND flow_sign = -1) AS is_sale,
           (flow_sign = -1 AND is_bonus = 'S') AS is_bonus_line,
           (return_sign = -1) AS is_return,
           CASE WHEN is_bonus = 'S' THEN 0 ELSE return_sign END AS line_sign
    FROM operation_types
),
classed_lines AS (
    SELECT DISTINCT ON (i.invoice_id, i.line_seq)
           h.company_id, CAST(date_trunc('month', CAST(h.billed_at AS DATE)) AS DATE) AS month,
           CAST((i.gross - i.discount - i.rebate + i.subst_tax + i.excise_tax) * h.item_factor AS DECIMAL(20, 6)) AS v,
           o.is_sale, o.is_bonus_line, o.is_return, o.line_sign
    FROM invoice_items i
    JOIN invoices h ON h.invoice_id = i.invoice_id
    JOIN classed_versions o ON o.op_code = h.op_code AND o.op_version_at = h.op_version_at
    WHERE h.einvoice_status = 'A' AND h.billed_at IS NOT NULL AND (o.is_sale OR o.is_bonus_line OR o.is_return)
),
sums AS (
    SELECT month, company_id,
           CAST(sum(v) FILTER (WHERE is_sale AND NOT is_bonus_line AND NOT is_return) AS DECIMAL(38, 6)) AS gross_sales,
           CAST(coalesce(sum(v) FILTER (WHERE is_bonus_line), 0) AS DECIMAL(38, 6)) AS bonus_value,
           CAST(coalesce(sum(v) FILTER (WHERE is_return), 0) AS DECIMAL(38, 6)) AS returns_value,
           CAST(sum(v * line_sign) FILTER (WHERE is_sale) AS DECIMAL(38, 6)) AS net
    FROM classed_lines GROUP BY ALL
)
SELECT month, company_id, gross_sales, bonus_value, returns_value, net,
       100.0 * CAST(bonus_value AS DOUBLE) / nullif(CAST(gross_sales AS DOUBLE), 0) AS bonus_share_pct,
       100.0 * CAST(returns_value AS DOUBLE) / nullif(CAST(gross_sales AS DOUBLE), 0) AS return_share_pct
FROM sums
