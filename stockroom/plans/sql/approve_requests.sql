WITH RECURSIVE decisions AS (SELECT *, row_number() OVER (ORDER BY seq) AS k FROM account_updates WHERE action = 'approve'),
checked AS (
  SELECT d.k, d.seq, d.request_id, lower(q.username) AS lu, lower(q.email) AS le,
    CASE WHEN d.role IS NULL OR d.role NOT IN ('admin', 'staff') THEN 'invalid_role'
         WHEN q.id IS NULL OR q.processed IS NULL OR q.processed THEN 'not_found' END AS local_status,
    coalesce(lower(q.username) IN (SELECT lower(username) FROM users WHERE username IS NOT NULL)
          OR lower(q.email) IN (SELECT lower(email) FROM users WHERE email IS NOT NULL), false) AS user_clash
  FROM decisions d LEFT JOIN user_requests q ON q.id = d.request_id),
walk(k, seq, request_id, status, reqs, names, emails) AS (
  SELECT 0, CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), CAST([] AS BIGINT[]), CAST([] AS VARCHAR[]), CAST([] AS VARCHAR[])
  UNION ALL
  SELECT c.k, c.seq, c.request_id,
    CASE WHEN c.local_status IS NOT NULL THEN c.local_status
         WHEN list_contains(w.reqs, c.request_id) THEN 'not_found'
         WHEN c.user_clash OR list_contains(w.names, c.lu) OR list_contains(w.emails, c.le) THEN 'conflict'
         ELSE 'approved' END,
    CASE WHEN c.local_status IS NULL AND NOT list_contains(w.reqs, c.request_id)
              AND NOT (c.user_clash OR list_contains(w.names, c.lu) OR list_contains(w.emails, c.le))
         THEN list_append(w.reqs, c.request_id) ELSE w.reqs END,
    CASE WHEN c.local_status IS NULL AND NOT list_contains(w.reqs, c.request_id)
              AND NOT (c.user_clash OR list_contains(w.names, c.lu) OR list_contains(w.emails, c.le))
         THEN list_append(w.names, c.lu) ELSE w.names END,
    CASE WHEN c.local_status IS NULL AND NOT list_contains(w.reqs, c.request_id)
              AND NOT (c.user_clash OR list_contains(w.names, c.lu) OR list_contains(w.emails, c.le))
         THEN list_append(w.emails, c.le) ELSE w.emails END
  FROM walk w JOIN checked c ON c.k = w.k + 1)
SELECT seq, request_id, status FROM walk WHERE k > 0 ORDER BY seq
