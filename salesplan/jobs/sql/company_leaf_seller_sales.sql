, lines AS (
    SELECT m.plan_id, l.company_id, m.group_id, l.leaf_id, l.day, l.seller_id, l.net
    FROM py_lines l JOIN sel_mapping m ON m.leaf_id = l.leaf_id
    WHERE EXISTS (SELECT 1 FROM elements e WHERE e.plan_id = m.plan_id AND e.company_id = l.company_id)
),
own AS (SELECT DISTINCT plan_id, company_id, group_id, leaf_id, day FROM lines WHERE leaf_id = group_id)
SELECT o.plan_id, o.company_id, o.group_id, o.leaf_id, o.day, l.seller_id, CAST(sum(l.net) AS DECIMAL(38, 6)) AS revenue
FROM own o JOIN lines l ON l.plan_id = o.plan_id AND l.company_id = o.company_id AND l.group_id = o.group_id
                       AND l.day = o.day
GROUP BY ALL
