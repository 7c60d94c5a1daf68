WITH RECURSIVE rows_ AS (SELECT *, row_number() OVER (ORDER BY seq) AS k FROM account_requests WHERE action = 'import'),
checked AS (
  SELECT k, seq, lower(username) AS lu, lower(email) AS le, CASE
    WHEN username IS NULL OR username = '' OR password IS NULL OR password = '' OR email IS NULL OR email = '' THEN 'missing'
    WHEN NOT regexp_full_match(username, '[A-Za-z0-9_-]+') OR length(username) > 50 THEN 'bad_username'
    WHEN NOT regexp_full_match(email, '[^\s@]+@[^\s@]+\.[^\s@]+') OR length(email) > 100 THEN 'bad_email'
    WHEN length(firstname) > 100 OR length(lastname) > 100 THEN 'bad_name'
    WHEN role IS NOT NULL AND role NOT IN ('admin', 'staff', 'user') THEN 'bad_role'
    WHEN lower(username) IN (SELECT lower(username) FROM users WHERE username IS NOT NULL)
      OR lower(email) IN (SELECT lower(email) FROM users WHERE email IS NOT NULL) THEN 'taken' END AS local_status
  FROM rows_),
walk(k, seq, status, names, emails) AS (
  SELECT 0, CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), CAST([] AS VARCHAR[]), CAST([] AS VARCHAR[])
  UNION ALL
  SELECT c.k, c.seq,
    CASE WHEN c.local_status IS NOT NULL THEN c.local_status
         WHEN list_contains(w.names, c.lu) OR list_contains(w.emails, c.le) THEN 'taken' ELSE 'created' END,
    CASE WHEN c.local_status IS NULL AND NOT (list_contains(w.names, c.lu) OR list_contains(w.emails, c.le))
         THEN list_append(w.names, c.lu) ELSE w.names END,
    CASE WHEN c.local_status IS NULL AND NOT (list_contains(w.names, c.lu) OR list_contains(w.emails, c.le))
         THEN list_append(w.emails, c.le) ELSE w.emails END
  FROM walk w JOIN checked c ON c.k = w.k + 1)
SELECT seq, status FROM walk WHERE k > 0 ORDER BY seq
