SELECT id, username, email, role, created_at FROM users ORDER BY created_at DESC NULLS LAST, id DESC
