, pairs AS (
    SELECT f.plan_id, f.group_id, f.growth_pct AS planned_growth_pct,
           coalesce((SELECT sum(l.net) FROM sales_lines l JOIN mapping m ON m.leaf_id = l.leaf_id
                     WHERE m.plan_id = f.plan_id AND m.group_id = f.group_id
                       AND l.day BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'), 0) AS py_net,
           coalesce((SELECT sum(l.net) FROM sales_lines l JOIN mapping m ON m.leaf_id = l.leaf_id
                     WHERE m.plan_id = f.plan_id AND m.group_id = f.group_id
                       AND l.day BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'), 0) AS cy_net
    FROM first_group_row f WHERE f.plan_id IN (SELECT plan_id FROM selected_plans)
)
SELECT plan_id, group_id, CAST(py_net AS DECIMAL(38, 6)) AS py_net, CAST(cy_net AS DECIMAL(38, 6)) AS cy_net,
       100.0 * CAST(cy_net - py_net AS DOUBLE) / nullif(CAST(py_net AS DOUBLE), 0) AS growth_pct,
       planned_growth_pct
FROM pairs
