, held AS (
    SELECT CAST(date_trunc('month', l.day) AS DATE) AS month, l.partner_id, l.seller_id, l.net,
           CASE WHEN EXISTS (SELECT 1 FROM transfers t WHERE t.partner_id = l.partner_id AND t.changed_at < l.day + INTERVAL 1 DAY)
                THEN (SELECT first(t.new_seller_id ORDER BY t.changed_at DESC, t.id DESC) FROM transfers t
                      WHERE t.partner_id = l.partner_id AND t.changed_at < l.day + INTERVAL 1 DAY)
                WHEN EXISTS (SELECT 1 FROM transfers t WHERE t.partner_id = l.partner_id AND t.changed_at IS NOT NULL)
                THEN (SELECT first(t.old_seller_id ORDER BY t.changed_at, t.id) FROM transfers t
                      WHERE t.partner_id = l.partner_id AND t.changed_at IS NOT NULL)
                ELSE (SELECT p.seller_id FROM portfolios p WHERE p.partner_id = l.partner_id) END AS holder_id
    FROM sales_lines l WHERE l.partner_id IS NOT NULL
)
SELECT month, holder_id, count(DISTINCT partner_id) AS partners, CAST(coalesce(sum(net), 0) AS DECIMAL(38, 6)) AS revenue,
       CAST(coalesce(sum(net) FILTER (seller_id = holder_id), 0) AS DECIMAL(38, 6)) AS own_revenue
FROM held GROUP BY month, holder_id
