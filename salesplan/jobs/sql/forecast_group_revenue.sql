, planned AS (
    SELECT DISTINCT g.plan_id, g.group_id, CAST(date_trunc('month', p.effective_date) AS DATE) AS month
    FROM plans p JOIN plan_groups g ON g.plan_id = p.plan_id
    WHERE p.effective_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
),
monthly AS (
    SELECT m.plan_id, m.group_id, CAST(date_trunc('month', l.day) AS DATE) AS sold, coalesce(sum(l.net), 0) AS net
    FROM sales_lines l JOIN mapping m ON m.leaf_id = l.leaf_id GROUP BY ALL
),
spans AS (
    SELECT p.*, (SELECT min(m.sold) FROM monthly m WHERE m.plan_id = p.plan_id AND m.group_id = p.group_id
                 AND m.sold >= p.month - INTERVAL 12 MONTH AND m.sold < p.month) AS first_sold
    FROM planned p
),
history AS (
    SELECT s.plan_id, s.group_id, s.month, k.back, coalesce(m.net, 0) AS net
    FROM spans s CROSS JOIN (SELECT unnest(range(1, 13)) AS back) k
    LEFT JOIN monthly m ON m.plan_id = s.plan_id AND m.group_id = s.group_id AND m.sold = s.month - to_months(CAST(k.back AS INTEGER))
    WHERE s.month - to_months(CAST(k.back AS INTEGER)) >= s.first_sold
)
SELECT p.plan_id, p.group_id, p.month,
       coalesce((SELECT median(CAST(h.net AS DOUBLE)) FROM history h WHERE h.plan_id = p.plan_id AND h.group_id = p.group_id), 0)
           AS forecast,
       1.1 * CAST(coalesce((SELECT sum(m.net) FROM monthly m WHERE m.plan_id = p.plan_id AND m.group_id = p.group_id
                            AND m.sold = p.month - INTERVAL 12 MONTH), 0) AS DOUBLE) AS rule,
       CAST(coalesce((SELECT sum(m.net) FROM monthly m WHERE m.plan_id = p.plan_id AND m.group_id = p.group_id
                      AND m.sold = p.month), 0) AS DECIMAL(38, 6)) AS actual
FROM planned p
