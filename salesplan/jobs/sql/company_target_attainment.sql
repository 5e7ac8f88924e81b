, may_plans AS (SELECT plan_id FROM plans WHERE effective_date = DATE '2025-05-01'),
may_elements AS (
    SELECT p.plan_id, e.c.company_seq AS company_seq, e.c.company_id AS company_id,
           e.c.baseline AS baseline, e.c.growth_pct AS growth_pct
    FROM plans p, (SELECT unnest(p.companies) AS c) e
    WHERE p.plan_id IN (SELECT plan_id FROM may_plans)
),
split AS (
    SELECT e.plan_id, e.company_seq, e.company_id,
           CAST(coalesce(coalesce((SELECT sum(l.net) FROM sales_lines l JOIN mapping m ON m.leaf_id = l.leaf_id
                                   WHERE m.plan_id = e.plan_id AND l.company_id = e.company_id
                                     AND l.day BETWEEN DATE '2025-04-01' AND DATE '2025-04-30'), e.baseline), 0)
                AS DOUBLE) * (1 + coalesce(CAST(e.growth_pct AS DOUBLE), 10.0) / 100.0) AS target
    FROM may_elements e
),
measured AS (
    SELECT s.*,
           CAST(coalesce((SELECT sum(l.net) FROM sales_lines l JOIN mapping m ON m.leaf_id = l.leaf_id
                          WHERE m.plan_id = s.plan_id AND l.company_id = s.company_id
                            AND l.day BETWEEN DATE '2025-05-01' AND DATE '2025-05-31'), 0) AS DECIMAL(38, 6)) AS actual
    FROM split s
)
SELECT plan_id, company_seq, company_id, target, actual, target - CAST(actual AS DOUBLE) AS gap,
       100.0 * CAST(actual AS DOUBLE) / nullif(target, 0) AS attainment_pct
FROM measured
