, att AS (
    SELECT c.company_id, t.tier,
           coalesce((SELECT sum(l.net) FROM sales_lines l JOIN mapping m ON m.leaf_id = l.leaf_id
                     WHERE m.plan_id = t.plan_id AND l.company_id = c.company_id
                       AND l.day BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'), 0) AS actual,
           coalesce((SELECT sum(g.target) FROM plan_groups g WHERE g.plan_id = t.plan_id), 0) AS target
    FROM (SELECT DISTINCT company_id FROM invoices) c, tiers t
),
ext AS (
    SELECT company_id, tier, actual, target FROM att
    UNION ALL
    SELECT company_id, CAST((SELECT count(*) FROM tiers) + 1 AS INTEGER), 0, 0 FROM (SELECT DISTINCT company_id FROM invoices)
),
stop AS (
    SELECT company_id, min(tier) AS k FROM ext
    WHERE target - actual > 0 OR (actual = 0 AND target = 0) GROUP BY company_id
)
SELECT s.company_id,
       CAST(CASE WHEN e.target - e.actual > 0 THEN s.k WHEN s.k = 1 THEN NULL ELSE s.k END AS INTEGER) AS tier,
       CAST(CASE WHEN e.target - e.actual > 0 THEN e.target WHEN s.k = 1 THEN NULL ELSE p.target END AS DECIMAL(38, 6))
           AS target,
       CAST(CASE WHEN e.target - e.actual > 0 THEN e.actual WHEN s.k = 1 THEN NULL ELSE p.actual END AS DECIMAL(38, 6))
           AS actual
FROM stop s
JOIN ext e ON e.company_id = s.company_id AND e.tier = s.k
LEFT JOIN ext p ON p.company_id = s.company_id AND p.tier = s.k - 1
