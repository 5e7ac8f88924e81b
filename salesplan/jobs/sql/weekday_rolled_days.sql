, days AS (SELECT DISTINCT CAST(billed_at AS DATE) AS d FROM invoices WHERE year(billed_at) = 2024),
moved AS (
    SELECT d, CASE WHEN month(d) = 2 AND day(d) = 29 THEN make_date(2025, 2, 28)
                   ELSE make_date(2025, month(d), day(d)) END AS m
    FROM days
)
SELECT d AS source_day,
       CAST(CASE dayofweek(m) WHEN 6 THEN m + INTERVAL 2 DAY WHEN 0 THEN m + INTERVAL 1 DAY ELSE m END AS DATE)
           AS target_day
FROM moved
