, daily AS (
    SELECT DISTINCT m.plan_id, m.group_id, l.day FROM py_lines l JOIN mapping m ON m.leaf_id = l.leaf_id
)
SELECT d.plan_id, d.day, min(d.group_id) AS group_id,
       (SELECT f.baseline FROM first_group_row f WHERE f.plan_id = d.plan_id AND f.group_id = min(d.group_id))
           AS baseline
FROM daily d GROUP BY d.plan_id, d.day
