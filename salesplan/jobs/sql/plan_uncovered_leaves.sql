, source_months AS (
    SELECT plan_id, CAST(date_trunc('month', effective_date) - INTERVAL 12 MONTH AS DATE) AS source_month
    FROM plans WHERE effective_date IS NOT NULL
)
SELECT s.plan_id, s.source_month, l.leaf_id, CAST(sum(l.net) AS DECIMAL(38, 6)) AS net, count(*) AS lines
FROM source_months s JOIN sales_lines l ON CAST(date_trunc('month', l.day) AS DATE) = s.source_month
WHERE NOT EXISTS (SELECT 1 FROM mapping m WHERE m.plan_id = s.plan_id AND m.leaf_id = l.leaf_id)
GROUP BY s.plan_id, s.source_month, l.leaf_id
