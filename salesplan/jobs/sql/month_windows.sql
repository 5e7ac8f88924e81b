SELECT plan_id,
       CAST(date_trunc('month', effective_date) AS DATE) AS own_start,
       CAST(last_day(effective_date) AS DATE) AS own_end,
       CAST(date_trunc('month', effective_date) - INTERVAL 1 MONTH AS DATE) AS pm_start,
       CAST(last_day(date_trunc('month', effective_date) - INTERVAL 1 MONTH) AS DATE) AS pm_end,
       CAST(date_trunc('month', effective_date) - INTERVAL 12 MONTH AS DATE) AS py_start,
       CAST(last_day(date_trunc('month', effective_date) - INTERVAL 12 MONTH) AS DATE) AS py_end
FROM plans WHERE effective_date IS NOT NULL
