, roster AS (
    SELECT ps.*, coalesce((SELECT r.revenue FROM pm_seller_revenue r WHERE r.seller_id = ps.seller_id), 0) AS fresh
    FROM plan_sellers ps WHERE ps.plan_id IN (SELECT plan_id FROM selected_plans)
)
SELECT plan_id, seller_seq, seller_id,
       100.0 * CAST(fresh AS DOUBLE) / nullif((SELECT CAST(sum(x.fresh) AS DOUBLE) FROM
            (SELECT DISTINCT ON (seller_id) seller_id, fresh FROM roster r2 WHERE r2.plan_id = roster.plan_id) x), 0)
           AS share_pct,
       CAST(fresh AS DECIMAL(38, 6)) AS revenue, manager_id, user_group_id
FROM roster
