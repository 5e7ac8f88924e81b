SELECT p.seller_id, count(DISTINCT p.partner_id) AS partners,
       count(DISTINCT l.partner_id) AS buying_partners,
       CAST(coalesce(sum(l.net), 0) AS DECIMAL(38, 6)) AS revenue,
       CAST(coalesce(sum(l.net) FILTER (l.seller_id IS DISTINCT FROM p.seller_id OR p.seller_id IS NULL), 0)
            AS DECIMAL(38, 6)) AS other_revenue
FROM portfolios p
LEFT JOIN (SELECT * FROM sales_lines WHERE day BETWEEN DATE '2025-01-01' AND DATE '2025-12-31') l
  ON l.partner_id = p.partner_id
GROUP BY p.seller_id
