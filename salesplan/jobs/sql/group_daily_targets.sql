, daily AS (
    SELECT m.plan_id, m.group_id, l.day, CAST(sum(l.net) AS DECIMAL(38, 6)) AS revenue
    FROM py_lines l JOIN mapping m ON m.leaf_id = l.leaf_id GROUP BY ALL
)
SELECT d.plan_id, d.group_id, d.day,
       (SELECT count(*) FROM daily x WHERE x.plan_id = d.plan_id AND x.group_id = d.group_id AND x.day <= d.day)
           AS day_seq,
       d.revenue,
       100.0 * CAST(d.revenue AS DOUBLE) / nullif((SELECT CAST(sum(x.revenue) AS DOUBLE) FROM daily x
                                                   WHERE x.plan_id = d.plan_id AND x.group_id = d.group_id), 0)
           AS weight_pct,
       10.0 AS growth_pct,
       CAST(round(d.revenue * 110 / 100, 6) AS DECIMAL(38, 6)) AS target
FROM daily d
