SELECT id, user_id, CASE WHEN coalesce(used, false) THEN 'used' WHEN expires_at < TIMESTAMP '2026-01-01 00:00:00' THEN 'expired' ELSE 'valid' END AS status
FROM password_resets ORDER BY id
