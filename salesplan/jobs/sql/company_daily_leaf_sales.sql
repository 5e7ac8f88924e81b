SELECT m.plan_id, l.company_id, m.group_id, l.leaf_id, l.day, CAST(sum(l.net) AS DECIMAL(38, 6)) AS revenue
FROM py_lines l JOIN sel_mapping m ON m.leaf_id = l.leaf_id
WHERE EXISTS (SELECT 1 FROM elements e WHERE e.plan_id = m.plan_id AND e.company_id = l.company_id)
GROUP BY ALL
