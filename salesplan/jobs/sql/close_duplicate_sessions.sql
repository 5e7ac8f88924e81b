SELECT s.user_id, s.session_seq, s.login_at,
       CASE WHEN s.logout_at IS NULL AND s.login_at > TIMESTAMP '2025-12-30 00:00:00'
                 AND s.login_at > (SELECT min(r.login_at) FROM sessions r
                                   WHERE r.user_id = s.user_id AND r.login_at > TIMESTAMP '2025-12-30 00:00:00')
            THEN TIMESTAMP '2025-12-31 00:00:00' ELSE s.logout_at END AS logout_at
FROM sessions s
