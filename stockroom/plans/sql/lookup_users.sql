SELECT id, username, email, role, created_at, firstname, lastname, profile_picture FROM users
WHERE id IN (SELECT user_id FROM password_resets) ORDER BY id
