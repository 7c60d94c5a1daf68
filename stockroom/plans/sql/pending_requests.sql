SELECT id, username, email, created_at FROM user_requests WHERE processed = false ORDER BY created_at NULLS FIRST, id
