SELECT group_id, ancestor_id, CAST(hops AS INTEGER) AS hops FROM anc
