SELECT p.plan_id, l.seller_id, m.group_id,
       (SELECT f.growth_pct FROM first_group_row f WHERE f.plan_id = p.plan_id AND f.group_id = m.group_id) AS growth_pct,
       CAST(round(sum(l.net), 2) AS DECIMAL(38, 2)) AS revenue
FROM plans p
JOIN sales_lines l ON date_trunc('month', l.day) = date_trunc('month', p.effective_date)
JOIN mapping m ON m.plan_id = p.plan_id AND m.leaf_id = l.leaf_id
WHERE p.effective_date IS NOT NULL
  AND l.seller_id IN (SELECT ps.seller_id FROM plan_sellers ps WHERE ps.plan_id = p.plan_id)
GROUP BY p.plan_id, l.seller_id, m.group_id
