, kept AS (
    SELECT * FROM plan_sellers
    WHERE plan_id IN (SELECT plan_id FROM selected_plans)
      AND NOT (coalesce(manager_id = 1, false) OR user_group_id IS NOT NULL)
),
team AS (
    SELECT s.seller_id, coalesce(r.revenue, 0) AS revenue FROM sellers s
    LEFT JOIN pm_seller_revenue r ON r.seller_id = s.seller_id
    WHERE s.manager_id = 1
),
shared AS (
    SELECT seller_id, revenue,
           100.0 * CAST(revenue AS DOUBLE) / nullif((SELECT CAST(sum(revenue) AS DOUBLE) FROM team), 0) AS share_pct
    FROM team
),
added AS (
    SELECT p.plan_id,
           coalesce((SELECT max(k.seller_seq) FROM kept k WHERE k.plan_id = p.plan_id), 0)
             + row_number() OVER (PARTITION BY p.plan_id ORDER BY s.share_pct DESC NULLS LAST, s.seller_id)
               AS seller_seq,
           s.seller_id, s.share_pct, CAST(s.revenue AS DECIMAL(38, 6)) AS revenue,
           CAST(1 AS BIGINT) AS manager_id, CAST(NULL AS BIGINT) AS user_group_id
    FROM selected_plans p, shared s
)
SELECT plan_id, seller_seq, seller_id, CAST(share_pct AS DOUBLE) AS share_pct, CAST(revenue AS DECIMAL(38, 6)) AS revenue,
       manager_id, user_group_id FROM kept
UNION ALL
SELECT plan_id, seller_seq, seller_id, share_pct, revenue, manager_id, user_group_id FROM added
