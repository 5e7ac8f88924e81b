, all_tiers AS (
    SELECT tier, plan_id FROM tiers
    UNION ALL SELECT CAST((SELECT count(*) FROM tiers) + 1 AS INTEGER), NULL
    UNION ALL SELECT CAST(NULL AS INTEGER), NULL
)
SELECT t.tier, g.group_id AS leaf_id,
       CASE WHEN t.tier IS NULL THEN 0
            WHEN t.plan_id IS NULL THEN NULL
            ELSE (SELECT m.group_id FROM mapping m WHERE m.plan_id = t.plan_id AND m.leaf_id = g.group_id) END
           AS group_id
FROM product_groups g, all_tiers t
