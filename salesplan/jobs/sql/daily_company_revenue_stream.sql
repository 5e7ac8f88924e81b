SELECT day, company_id, CAST(sum(net) AS DECIMAL(38, 6)) AS net, count(*) AS lines
FROM sales_lines GROUP BY ALL
