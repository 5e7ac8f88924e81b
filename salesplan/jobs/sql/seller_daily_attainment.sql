, june_daily AS (
    SELECT m.plan_id, m.group_id, l.day, round(sum(l.net) * 110 / 100, 6) AS target
    FROM py_lines l JOIN mapping m ON m.leaf_id = l.leaf_id
    WHERE m.plan_id IN (SELECT plan_id FROM selected_plans)
    GROUP BY ALL
),
june_moved AS (
    SELECT *, CASE WHEN month(day) = 2 AND day(day) = 29 THEN make_date(2025, 2, 28)
                   ELSE make_date(2025, month(day), day(day)) END AS m
    FROM june_daily
),
seller_day_rows AS (
    SELECT s.plan_id, s.seller_id,
           CAST(CASE dayofweek(d.m) WHEN 6 THEN d.m + INTERVAL 2 DAY WHEN 0 THEN d.m + INTERVAL 1 DAY ELSE d.m END
                AS DATE) AS day,
           CAST(d.target AS DOUBLE) * CAST(s.share_pct AS DOUBLE) / 100.0 AS target
    FROM plan_sellers s JOIN june_moved d ON d.plan_id = s.plan_id
),
per_day AS (SELECT plan_id, seller_id, day, sum(target) AS target FROM seller_day_rows GROUP BY ALL),
measured AS (
    SELECT p.*,
           CAST(coalesce((SELECT sum(l.net) FROM sales_lines l JOIN mapping m ON m.leaf_id = l.leaf_id
                          WHERE m.plan_id = p.plan_id AND l.seller_id = p.seller_id AND l.day = p.day), 0)
                AS DECIMAL(38, 6)) AS actual
    FROM per_day p
)
SELECT plan_id, seller_id, day, target, actual,
       100.0 * CAST(actual AS DOUBLE) / nullif(target, 0) AS attainment_pct
FROM measured
