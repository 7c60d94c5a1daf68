SELECT a.seq, a.user_id, CASE WHEN a.role IS NULL OR a.role NOT IN ('admin', 'staff', 'user') THEN 'invalid_role'
  WHEN u.id IS NULL THEN 'not_found' ELSE 'updated' END AS status
FROM account_updates a LEFT JOIN users u ON u.id = a.user_id WHERE a.action = 'role' ORDER BY a.seq
