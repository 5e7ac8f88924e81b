, per_group AS (
    SELECT m.plan_id, m.group_id, CAST(sum(l.net) AS DECIMAL(38, 6)) AS revenue
    FROM py_lines l JOIN mapping m ON m.leaf_id = l.leaf_id GROUP BY ALL
)
SELECT plan_id, group_id, revenue,
       CAST((SELECT sum(x.revenue) FROM per_group x WHERE x.plan_id = p.plan_id) AS DECIMAL(38, 6)) AS plan_total
FROM per_group p
