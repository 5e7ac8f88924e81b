, listed_may AS (
    SELECT plan_id, group_id, CAST(sum(target) AS DECIMAL(38, 6)) AS target FROM plan_groups
    WHERE plan_id IN (SELECT plan_id FROM plans WHERE effective_date = DATE '2025-05-01') GROUP BY ALL
)
SELECT g.plan_id, g.group_id, g.target,
       CAST(coalesce((SELECT sum(l.net) FROM sales_lines l JOIN mapping m ON m.leaf_id = l.leaf_id
                      WHERE m.plan_id = g.plan_id AND m.group_id = g.group_id
                        AND l.day BETWEEN DATE '2025-05-01' AND DATE '2025-05-31'), 0) AS DECIMAL(38, 6)) AS actual,
       CAST(g.target - coalesce((SELECT sum(l.net) FROM sales_lines l JOIN mapping m ON m.leaf_id = l.leaf_id
                      WHERE m.plan_id = g.plan_id AND m.group_id = g.group_id
                        AND l.day BETWEEN DATE '2025-05-01' AND DATE '2025-05-31'), 0) AS DECIMAL(38, 6)) AS gap
FROM listed_may g
