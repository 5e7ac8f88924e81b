SELECT plan_id, leaf_id, group_id, CAST(hops AS INTEGER) AS hops FROM mapping
