, fresh AS (
    SELECT m.plan_id, m.group_id, sum(l.net) AS revenue
    FROM py_lines l JOIN mapping m ON m.leaf_id = l.leaf_id
    WHERE m.plan_id IN (SELECT plan_id FROM selected_plans)
    GROUP BY ALL HAVING sum(l.net) IS NOT NULL
)
SELECT g.plan_id, g.group_seq, g.group_id,
       CASE WHEN f.plan_id IS NULL THEN g.baseline ELSE CAST(f.revenue AS DECIMAL(20, 6)) END AS baseline,
       g.growth_pct,
       CASE WHEN f.plan_id IS NULL THEN g.target
            ELSE CAST(round(f.revenue * (100 + coalesce(g.growth_pct, 10)) / 100, 6) AS DECIMAL(20, 6)) END AS target,
       g.user_id, g.created_at
FROM plan_groups g LEFT JOIN fresh f ON f.plan_id = g.plan_id AND f.group_id = g.group_id
