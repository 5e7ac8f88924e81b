, late AS (
    SELECT * FROM invoices
    WHERE billed_at IS NOT NULL AND date_trunc('month', changed_at) > date_trunc('month', billed_at)
)
SELECT CAST(date_trunc('month', l.billed_at) AS DATE) AS month, l.company_id, count(*) AS invoices,
       CAST(sum((SELECT sum(s.net) FROM sales_lines s WHERE s.invoice_id = l.invoice_id)) AS DECIMAL(38, 6)) AS net,
       max(l.changed_at) AS latest_change
FROM late l GROUP BY ALL
