, source_months AS (
    SELECT plan_id, CAST(date_trunc('month', effective_date) - INTERVAL 12 MONTH AS DATE) AS source_month
    FROM plans WHERE effective_date IS NOT NULL
),
month_lines AS (
    SELECT s.plan_id, s.source_month, l.net,
           EXISTS (SELECT 1 FROM mapping m WHERE m.plan_id = s.plan_id AND m.leaf_id = l.leaf_id) AS covered
    FROM source_months s JOIN sales_lines l ON CAST(date_trunc('month', l.day) AS DATE) = s.source_month
),
sums AS (
SELECT s.plan_id, s.source_month,
       CAST(coalesce((SELECT sum(x.net) FROM month_lines x WHERE x.plan_id = s.plan_id), 0) AS DECIMAL(38, 6))
           AS total_net,
       CAST(coalesce((SELECT sum(x.net) FROM month_lines x WHERE x.plan_id = s.plan_id AND x.covered), 0)
            AS DECIMAL(38, 6)) AS covered_net,
       CAST(coalesce((SELECT sum(x.net) FROM month_lines x WHERE x.plan_id = s.plan_id AND NOT x.covered), 0)
            AS DECIMAL(38, 6)) AS uncovered_net,
       (SELECT count(*) FROM month_lines x WHERE x.plan_id = s.plan_id AND NOT x.covered) AS uncovered_lines
FROM source_months s
)
SELECT *, 100.0 * CAST(covered_net AS DOUBLE) / nullif(CAST(total_net AS DOUBLE), 0) AS coverage_pct FROM sums
