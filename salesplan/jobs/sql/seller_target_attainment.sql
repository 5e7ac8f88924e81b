, may_plans AS (SELECT plan_id FROM plans WHERE effective_date = DATE '2025-05-01'),
roster AS (SELECT DISTINCT plan_id, seller_id FROM plan_sellers WHERE plan_id IN (SELECT plan_id FROM may_plans)),
alloc AS (
    SELECT s.plan_id, s.seller_id, sum(CAST(g.target AS DOUBLE) * CAST(s.share_pct AS DOUBLE) / 100.0) AS target
    FROM plan_sellers s JOIN plan_groups g ON g.plan_id = s.plan_id
    WHERE s.plan_id IN (SELECT plan_id FROM may_plans) GROUP BY ALL
),
act AS (
    SELECT r.plan_id, r.seller_id,
           coalesce((SELECT sum(l.net) FROM sales_lines l JOIN mapping m ON m.leaf_id = l.leaf_id
                     WHERE m.plan_id = r.plan_id AND l.seller_id = r.seller_id
                       AND l.day BETWEEN DATE '2025-05-01' AND DATE '2025-05-31'), 0) AS actual
    FROM roster r
)
SELECT a.plan_id, a.seller_id, t.target, CAST(a.actual AS DECIMAL(38, 6)) AS actual,
       100.0 * CAST(a.actual AS DOUBLE) / nullif(t.target, 0) AS attainment_pct
FROM act a LEFT JOIN alloc t ON t.plan_id = a.plan_id AND t.seller_id = a.seller_id
