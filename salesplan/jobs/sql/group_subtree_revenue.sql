, closure(leaf_id, group_id) AS (
    SELECT group_id, group_id FROM product_groups
    UNION
    SELECT c.leaf_id, g.parent_id FROM closure c JOIN product_groups g ON g.group_id = c.group_id
    WHERE g.parent_id IS NOT NULL
),
month_lines AS (SELECT * FROM sales_lines WHERE day BETWEEN DATE '2025-05-01' AND DATE '2025-05-31' AND leaf_id IS NOT NULL)
SELECT g.group_id,
       (SELECT CAST(sum(l.net) AS DECIMAL(38, 6)) FROM month_lines l
        WHERE EXISTS (SELECT 1 FROM closure c WHERE c.leaf_id = l.leaf_id AND c.group_id = g.group_id)) AS net,
       (SELECT count(*) FROM month_lines l
        WHERE EXISTS (SELECT 1 FROM closure c WHERE c.leaf_id = l.leaf_id AND c.group_id = g.group_id)) AS lines
FROM product_groups g
