, b AS (
    SELECT e.plan_id, e.company_seq, e.company_id, e.growth_pct,
           CAST(coalesce(coalesce((SELECT sum(l.net) FROM pm_lines l JOIN sel_mapping m ON m.leaf_id = l.leaf_id
                                   WHERE m.plan_id = e.plan_id AND l.company_id = e.company_id), e.baseline), 0)
                AS DECIMAL(38, 6)) AS baseline
    FROM elements e
)
SELECT plan_id, company_seq, company_id, baseline,
       100.0 * CAST(baseline AS DOUBLE) / nullif((SELECT CAST(sum(x.baseline) AS DOUBLE) FROM b x
                                                  WHERE x.plan_id = b.plan_id), 0) AS weight_pct,
       coalesce(CAST(growth_pct AS DOUBLE), 10.0) AS growth_pct,
       CAST(baseline AS DOUBLE) * (1 + coalesce(CAST(growth_pct AS DOUBLE), 10.0) / 100.0) AS target,
       DATE '2025-05-01' AS start_date, DATE '2025-05-31' AS end_date
FROM b
