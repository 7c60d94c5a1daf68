WITH u AS (SELECT * FROM product_requests WHERE action = 'update'),
holders AS (SELECT lower(code) AS lc, min(id) AS mn, max(id) AS mx FROM products GROUP BY 1),
checked AS (
  SELECT u.seq, u.id, lower(u.code) AS lc,
    CASE WHEN u.id IS NULL OR u.name IS NULL OR u.name = '' OR u.code IS NULL OR u.code = '' OR u.type IS NULL OR u.type = ''
           OR u.brand IS NULL OR u.brand = '' OR u.price IS NULL OR u.price = 0 OR u.quantity IS NULL THEN 'invalid'
         WHEN p.id IS NULL THEN 'not_found'
         WHEN h.lc IS NOT NULL AND NOT (h.mn = u.id AND h.mx = u.id) THEN 'duplicate_code' END AS local_status
  FROM u LEFT JOIN products p ON p.id = u.id LEFT JOIN holders h ON h.lc = lower(u.code)),
firsts AS (SELECT lc, arg_min(id, seq) AS first_id FROM checked WHERE local_status IS NULL GROUP BY lc)
SELECT c.seq, c.id,
  coalesce(c.local_status, CASE WHEN c.id = f.first_id THEN 'updated' ELSE 'duplicate_code' END) AS status
FROM checked c LEFT JOIN firsts f ON f.lc = c.lc ORDER BY c.seq
