, kept AS (
    SELECT * FROM plan_sellers
    WHERE plan_id IN (SELECT plan_id FROM selected_plans) AND NOT (user_group_id IS NULL OR user_group_id = 2)
),
raw_pm AS (
    SELECT seller_id, sum(net) AS revenue FROM pm_lines GROUP BY seller_id
),
members AS (
    SELECT s.seller_id, r.revenue FROM sellers s JOIN raw_pm r ON r.seller_id = s.seller_id
    WHERE s.is_active = 'S' AND s.seller_id NOT IN (0, 76) AND r.revenue IS NOT NULL AND r.revenue <> 0
      AND EXISTS (SELECT 1 FROM users u WHERE u.seller_id = s.seller_id AND u.user_group_id = 2)
),
den AS (
    SELECT CAST(sum(m.revenue) AS DOUBLE) AS d FROM members m
    WHERE EXISTS (SELECT 1 FROM users u WHERE u.seller_id = m.seller_id AND u.user_group_id = 2
                  AND u.last_access_at IS NOT NULL)
),
added AS (
    SELECT p.plan_id,
           coalesce((SELECT max(k.seller_seq) FROM kept k WHERE k.plan_id = p.plan_id), 0)
             + row_number() OVER (PARTITION BY p.plan_id ORDER BY m.seller_id) AS seller_seq,
           m.seller_id, 100.0 * CAST(m.revenue AS DOUBLE) / nullif((SELECT d FROM den), 0) AS share_pct,
           CAST(m.revenue AS DECIMAL(38, 6)) AS revenue,
           (SELECT u.seller_id FROM users u WHERE u.user_id = 1) AS manager_id,
           CAST(2 AS BIGINT) AS user_group_id
    FROM selected_plans p, members m
)
SELECT plan_id, seller_seq, seller_id, CAST(share_pct AS DOUBLE) AS share_pct, CAST(revenue AS DECIMAL(38, 6)) AS revenue,
       manager_id, user_group_id FROM kept
UNION ALL
SELECT plan_id, seller_seq, seller_id, share_pct, revenue, manager_id, user_group_id FROM added
