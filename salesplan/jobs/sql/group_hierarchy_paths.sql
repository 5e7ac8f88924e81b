, climb(group_id, node_id, hops, seen, cyc) AS (
    SELECT group_id, group_id, 0, [group_id], false FROM product_groups
    UNION ALL
    SELECT c.group_id, g.parent_id, c.hops + 1, list_append(c.seen, g.parent_id), list_contains(c.seen, g.parent_id)
    FROM climb c JOIN product_groups g ON g.group_id = c.node_id
    WHERE g.parent_id IS NOT NULL AND NOT c.cyc
),
marked AS (
    SELECT c.*, c.node_id IN (SELECT group_id FROM product_groups) AS is_group FROM climb c
),
per_group AS (
    SELECT group_id, bool_or(cyc) AS cyclic,
           arg_max(is_group, hops) AS last_is_group,
           max(hops) FILTER (WHERE is_group) AS root_hops,
           string_agg(CAST(node_id AS VARCHAR), '/' ORDER BY hops DESC) FILTER (WHERE is_group) AS path
    FROM marked GROUP BY group_id
)
SELECT p.group_id,
       CASE WHEN p.cyclic THEN NULL
            ELSE (SELECT m.node_id FROM marked m WHERE m.group_id = p.group_id AND m.hops = p.root_hops) END AS root_id,
       CASE WHEN p.cyclic THEN NULL ELSE CAST(p.root_hops AS INTEGER) END AS depth,
       CASE WHEN p.cyclic THEN NULL ELSE p.path END AS path,
       CASE WHEN p.cyclic THEN false ELSE NOT p.last_is_group END AS missing_parent
FROM per_group p
