SELECT l.plan_id, a.group_id, a.ancestor_id, CAST(min(a.hops) AS INTEGER) AS hops
FROM listed l
JOIN anc a ON a.group_id = l.group_id AND a.hops BETWEEN 1 AND 5
JOIN listed l2 ON l2.plan_id = l.plan_id AND l2.group_id = a.ancestor_id
WHERE a.group_id <> a.ancestor_id
GROUP BY ALL
