, june AS (
    SELECT l.*, m.plan_id FROM sales_lines l JOIN sel_mapping m ON m.leaf_id = l.leaf_id
    WHERE EXISTS (SELECT 1 FROM elements e WHERE e.plan_id = m.plan_id AND e.company_id = l.company_id)
),
closed AS (
    SELECT c.company_id, d.day
    FROM (SELECT DISTINCT company_id FROM elements) c,
         (SELECT CAST(unnest(generate_series(DATE '2025-06-01', DATE '2025-07-31', INTERVAL 1 DAY)) AS DATE) AS day) d
    WHERE isodow(d.day) >= 6 OR d.day = DATE '2025-06-19' OR (d.day = DATE '2025-06-20' AND c.company_id = 2)
       OR (d.day = DATE '2025-06-30' AND c.company_id = 1)
),
open_days AS (
    SELECT c.company_id, d.day
    FROM (SELECT DISTINCT company_id FROM elements) c,
         (SELECT CAST(unnest(generate_series(DATE '2025-06-01', DATE '2025-07-31', INTERVAL 1 DAY)) AS DATE) AS day) d
    WHERE NOT EXISTS (SELECT 1 FROM closed x WHERE x.company_id = c.company_id AND x.day = d.day)
),
entries AS (
    SELECT j.plan_id, j.company_id,
           (SELECT min(o.day) FROM open_days o
            WHERE o.company_id = j.company_id AND o.day >= CAST(j.day + INTERVAL 1 YEAR AS DATE)) AS day,
           CAST(j.net AS DOUBLE) * 1.1 AS target, CAST(NULL AS DECIMAL(20, 6)) AS actual
    FROM june j WHERE j.day BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
    UNION ALL
    SELECT plan_id, company_id, day, NULL, net FROM june WHERE day BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
),
days AS (
    SELECT plan_id, company_id, day, coalesce(sum(target), 0) AS target,
           CAST(coalesce(sum(actual), 0) AS DECIMAL(38, 6)) AS actual
    FROM entries GROUP BY ALL
)
SELECT d.*, (SELECT sum(x.target) FROM days x WHERE x.plan_id = d.plan_id AND x.company_id = d.company_id AND x.day <= d.day)
           AS target_to_date,
       (SELECT sum(x.actual) FROM days x WHERE x.plan_id = d.plan_id AND x.company_id = d.company_id AND x.day <= d.day)
           AS actual_to_date
FROM days d
