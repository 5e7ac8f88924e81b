, monthly AS (
    SELECT date_trunc('month', day) AS month, company_id, CAST(sum(net) AS DECIMAL(38, 6)) AS net, count(*) AS lines
    FROM sales_lines GROUP BY ALL
)
SELECT CAST(m.month AS DATE) AS month, m.company_id, m.net, m.lines,
       100.0 * CAST(m.net AS DOUBLE) / nullif((SELECT CAST(sum(x.net) AS DOUBLE) FROM monthly x WHERE x.month = m.month), 0)
           AS share_pct
FROM monthly m
