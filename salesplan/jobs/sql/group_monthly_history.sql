, months(month) AS (
    SELECT CAST(m AS DATE) FROM generate_series(DATE '2024-06-01', DATE '2025-05-01', INTERVAL 1 MONTH) t(m)
),
listed_groups AS (
    SELECT DISTINCT plan_id, group_id FROM plan_groups WHERE plan_id IN (SELECT plan_id FROM selected_plans)
)
SELECT g.plan_id, g.group_id, mo.month,
       CAST(coalesce((SELECT sum(l.net) FROM sales_lines l JOIN mapping m ON m.leaf_id = l.leaf_id
                      WHERE m.plan_id = g.plan_id AND m.group_id = g.group_id
                        AND CAST(date_trunc('month', l.day) AS DATE) = mo.month), 0) AS DECIMAL(38, 6)) AS net
FROM listed_groups g, months mo
