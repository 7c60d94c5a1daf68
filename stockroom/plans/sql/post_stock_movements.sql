WITH RECURSIVE req AS (SELECT DISTINCT * FROM movement_requests),
checked AS (
  SELECT r.seq, r.product_id, r.type, CAST(r.quantity AS BIGINT) AS quantity, CAST(p.quantity AS BIGINT) AS opening,
    CASE WHEN r.product_id IS NULL OR r.type IS NULL OR r.type = '' OR r.quantity IS NULL OR r.quantity <= 0 THEN 'invalid'
         WHEN p.id IS NULL THEN 'not_found'
         WHEN r.type NOT IN ('in', 'out') THEN 'invalid_type' END AS local_status
  FROM req r LEFT JOIN products p ON p.id = r.product_id),
valid AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY seq) AS k FROM checked WHERE local_status IS NULL),
fold(product_id, k, seq, refused, before, after) AS (
  SELECT product_id, k, seq, type = 'out' AND quantity > opening, opening,
    CASE WHEN type = 'out' AND quantity > opening THEN opening WHEN type = 'in' THEN opening + quantity ELSE opening - quantity END
  FROM valid WHERE k = 1
  UNION ALL
  SELECT v.product_id, v.k, v.seq, v.type = 'out' AND v.quantity > f.after, f.after,
    CASE WHEN v.type = 'out' AND v.quantity > f.after THEN f.after WHEN v.type = 'in' THEN f.after + v.quantity ELSE f.after - v.quantity END
  FROM fold f JOIN valid v ON v.product_id = f.product_id AND v.k = f.k + 1)
SELECT seq, product_id, CASE WHEN refused THEN 'insufficient_stock' ELSE 'accepted' END AS status,
  CASE WHEN refused THEN NULL ELSE before END AS previous_quantity, CASE WHEN refused THEN NULL ELSE after END AS new_quantity,
  CASE WHEN refused THEN before END AS available
FROM fold
UNION ALL
SELECT seq, product_id, local_status, NULL, NULL, NULL FROM checked WHERE local_status IS NOT NULL
ORDER BY seq
