, att AS (
    SELECT c.company_id, t.tier, t.plan_id,
           CAST(coalesce((SELECT sum(l.net) FROM sales_lines l JOIN mapping m ON m.leaf_id = l.leaf_id
                          WHERE m.plan_id = t.plan_id AND l.company_id = c.company_id
                            AND l.day BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'), 0) AS DECIMAL(38, 6)) AS actual,
           CAST(coalesce((SELECT sum(g.target) FROM plan_groups g WHERE g.plan_id = t.plan_id), 0) AS DECIMAL(38, 6))
               AS target
    FROM (SELECT DISTINCT company_id FROM invoices) c, tiers t
)
SELECT company_id, tier, plan_id, actual, target, CAST(target - actual AS DECIMAL(38, 6)) AS gap FROM att
