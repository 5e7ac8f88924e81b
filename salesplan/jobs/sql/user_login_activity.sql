SELECT user_id, CAST(date_trunc('month', login_at) AS DATE) AS month, count(*) AS logins,
       count(DISTINCT CAST(login_at AS DATE)) AS active_days,
       count(*) FILTER (WHERE logout_at IS NULL) AS open_sessions,
       coalesce(sum(epoch(logout_at - login_at) / 3600.0) FILTER (WHERE logout_at >= login_at), 0) AS closed_hours,
       count(*) FILTER (WHERE logout_at < login_at) AS bad_sessions
FROM (SELECT DISTINCT ON (session_seq) * FROM sessions) GROUP BY ALL
