SELECT e.plan_id, e.company_seq, e.company_id,
       CAST(coalesce((SELECT sum(l.net) FROM pm_lines l JOIN sel_mapping m ON m.leaf_id = l.leaf_id
                      WHERE m.plan_id = e.plan_id AND l.company_id = e.company_id), e.baseline) AS DECIMAL(38, 6))
           AS baseline
FROM elements e
