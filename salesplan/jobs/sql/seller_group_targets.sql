SELECT s.plan_id, s.seller_seq, s.seller_id, g.group_seq, g.group_id,
       CAST(g.target AS DOUBLE) * CAST(s.share_pct AS DOUBLE) / 100.0 AS target
FROM plan_sellers s LEFT JOIN plan_groups g ON g.plan_id = s.plan_id
