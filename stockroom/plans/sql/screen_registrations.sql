WITH RECURSIVE regs AS (SELECT *, row_number() OVER (ORDER BY seq) AS k FROM account_requests WHERE action = 'register'),
checked AS (
  SELECT k, seq, username, email, CASE
    WHEN username IS NULL OR username = '' OR password IS NULL OR password = '' OR email IS NULL OR email = '' THEN 'missing'
    WHEN NOT regexp_full_match(username, '[A-Za-z0-9_-]+') OR length(username) > 50 THEN 'bad_username'
    WHEN NOT regexp_full_match(email, '[^\s@]+@[^\s@]+\.[^\s@]+') OR length(email) > 100 THEN 'bad_email'
    WHEN username IN (SELECT username FROM users WHERE username IS NOT NULL)
      OR username IN (SELECT username FROM user_requests WHERE username IS NOT NULL)
      OR email IN (SELECT email FROM users WHERE email IS NOT NULL)
      OR email IN (SELECT email FROM user_requests WHERE processed = false AND email IS NOT NULL) THEN 'taken' END AS local_status
  FROM regs),
walk(k, seq, status, names, emails) AS (
  SELECT 0, CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), CAST([] AS VARCHAR[]), CAST([] AS VARCHAR[])
  UNION ALL
  SELECT c.k, c.seq,
    CASE WHEN c.local_status IS NOT NULL THEN c.local_status
         WHEN list_contains(w.names, c.username) OR list_contains(w.emails, c.email) THEN 'taken' ELSE 'accepted' END,
    CASE WHEN c.local_status IS NULL AND NOT (list_contains(w.names, c.username) OR list_contains(w.emails, c.email))
         THEN list_append(w.names, c.username) ELSE w.names END,
    CASE WHEN c.local_status IS NULL AND NOT (list_contains(w.names, c.username) OR list_contains(w.emails, c.email))
         THEN list_append(w.emails, c.email) ELSE w.emails END
  FROM walk w JOIN checked c ON c.k = w.k + 1)
SELECT seq, status FROM walk WHERE k > 0 ORDER BY seq
