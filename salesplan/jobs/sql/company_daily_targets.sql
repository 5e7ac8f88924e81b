, daily AS (
    SELECT m.plan_id, l.company_id, m.group_id, l.day, CAST(sum(l.net) AS DECIMAL(38, 6)) AS revenue
    FROM py_lines l JOIN sel_mapping m ON m.leaf_id = l.leaf_id
    WHERE EXISTS (SELECT 1 FROM elements e WHERE e.plan_id = m.plan_id AND e.company_id = l.company_id)
    GROUP BY ALL
)
SELECT d.plan_id, d.company_id, d.group_id, d.day, d.revenue,
       100.0 * CAST(d.revenue AS DOUBLE) / nullif((SELECT CAST(sum(x.revenue) AS DOUBLE) FROM daily x
            WHERE x.plan_id = d.plan_id AND x.company_id = d.company_id AND x.group_id = d.group_id), 0) AS weight_pct,
       100.0 * CAST(d.revenue AS DOUBLE) / nullif((SELECT CAST(f.baseline AS DOUBLE) FROM first_group_row f
            WHERE f.plan_id = d.plan_id AND f.group_id = d.group_id), 0) AS group_share_pct,
       10.0 AS growth_pct,
       CAST(d.revenue AS DOUBLE) * 1.1 AS target
FROM daily d
