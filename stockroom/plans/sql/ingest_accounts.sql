SELECT id, username, password, email, firstname, lastname, lower(trim(role)) AS role, created_at, profile_picture
FROM users ORDER BY id
