SELECT user_id, session_seq, login_at, logout_at FROM sessions
WHERE logout_at IS NULL AND login_at > TIMESTAMP '2025-12-30 00:00:00'
