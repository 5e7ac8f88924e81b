, daily AS (
    SELECT m.plan_id, m.group_id, l.day, round(sum(l.net) * 110 / 100, 6) AS target
    FROM py_lines l JOIN mapping m ON m.leaf_id = l.leaf_id GROUP BY ALL
),
moved AS (
    SELECT *, CASE WHEN month(day) = 2 AND day(day) = 29 THEN make_date(2025, 2, 28)
                   ELSE make_date(2025, month(day), day(day)) END AS m
    FROM daily
)
SELECT s.plan_id, s.seller_seq, s.seller_id, d.group_id, d.day AS source_date,
       CAST(CASE dayofweek(d.m) WHEN 6 THEN d.m + INTERVAL 2 DAY WHEN 0 THEN d.m + INTERVAL 1 DAY ELSE d.m END AS DATE)
           AS day,
       CAST(d.target AS DOUBLE) * CAST(s.share_pct AS DOUBLE) / 100.0 AS target
FROM plan_sellers s JOIN moved d ON d.plan_id = s.plan_id
