SELECT 'plan_groups' AS table_name, plan_id, group_id AS item_id, count(*) AS rows FROM plan_groups
GROUP BY plan_id, group_id HAVING count(*) > 1
UNION ALL
SELECT 'plan_sellers', plan_id, seller_id, count(*) FROM plan_sellers GROUP BY plan_id, seller_id HAVING count(*) > 1
