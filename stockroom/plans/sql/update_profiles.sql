WITH e AS (SELECT seq, user_id, email FROM account_updates WHERE action = 'profile'),
holders AS (SELECT lower(email) AS le, min(id) AS mn, max(id) AS mx FROM users GROUP BY 1),
checked AS (
  SELECT e.seq, e.user_id, lower(e.email) AS le, u.id IS NOT NULL AS found,
    CASE WHEN e.user_id IS NULL OR e.email IS NULL OR e.email = '' THEN 'invalid'
         WHEN h.le IS NOT NULL AND NOT (h.mn = e.user_id AND h.mx = e.user_id) THEN 'email_taken' END AS local_status
  FROM e LEFT JOIN users u ON u.id = e.user_id LEFT JOIN holders h ON h.le = lower(e.email)),
firsts AS (SELECT le, min(seq) AS first_seq, arg_min(user_id, seq) AS first_id FROM checked
           WHERE local_status IS NULL AND found GROUP BY le)
SELECT c.seq, c.user_id,
  coalesce(c.local_status,
    CASE WHEN f.first_seq < c.seq AND f.first_id <> c.user_id THEN 'email_taken'
         WHEN NOT c.found THEN 'not_found' ELSE 'updated' END) AS status
FROM checked c LEFT JOIN firsts f ON f.le = c.le ORDER BY c.seq
