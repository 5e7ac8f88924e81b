-- The destination plan's groups after copying plan 49 onto plan 73 with June 2024 revenue, without
-- the run's stamps (group_seq numbering and created_at), which depend on the run.
, source_groups AS (SELECT DISTINCT group_id FROM plan_groups WHERE plan_id = 49)
, py_revenue AS (
    SELECT m.group_id, sum(l.net) AS revenue
    FROM py_lines l JOIN mapping m ON m.leaf_id = l.leaf_id
    WHERE m.plan_id = 49
    GROUP BY ALL
)
SELECT CAST(73 AS BIGINT) AS plan_id, s.group_id,
       CASE WHEN p.revenue IS NULL THEN 0 ELSE CAST(p.revenue AS DECIMAL(20, 6)) END AS baseline,
       CASE WHEN p.revenue IS NULL THEN 0 ELSE 10 END AS growth_pct,
       CASE WHEN p.revenue IS NULL THEN 0 ELSE CAST(round(p.revenue * 1.1, 6) AS DECIMAL(20, 6)) END AS target,
       CAST(0 AS BIGINT) AS user_id
FROM source_groups s LEFT JOIN py_revenue p ON p.group_id = s.group_id
