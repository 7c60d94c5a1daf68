WITH RECURSIVE records AS (
  SELECT 0 AS source, id, lower(username) AS username, lower(email) AS email FROM users
  UNION ALL
  SELECT 1, id, lower(username), lower(email) FROM user_requests
), links AS (
  SELECT DISTINCT a.source, a.id, b.source AS to_source, b.id AS to_id
  FROM records a JOIN records b ON a.username = b.username AND a.username <> ''
  UNION
  SELECT DISTINCT a.source, a.id, b.source, b.id FROM records a JOIN records b ON a.email = b.email AND a.email <> ''
), reached AS (
  SELECT source, id, to_source, to_id FROM links
  UNION
  SELECT r.source, r.id, l.to_source, l.to_id FROM reached r JOIN links l ON l.source = r.to_source AND l.id = r.to_id
), grouped AS (
  SELECT source, id, MIN((to_source, to_id)) AS first, COUNT(*) AS group_size FROM reached GROUP BY source, id
)
SELECT CASE source WHEN 0 THEN 'user' ELSE 'request' END AS source, id,
       CASE first[1] WHEN 0 THEN 'user' ELSE 'request' END AS group_source, first[2] AS group_id, group_size
FROM grouped WHERE group_size > 1
