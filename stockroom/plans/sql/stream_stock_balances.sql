WITH RECURSIVE req AS (SELECT DISTINCT * FROM movement_requests),
checked AS (
  SELECT r.seq, r.product_id, r.type, r.received_at, CAST(r.quantity AS BIGINT) AS quantity, CAST(p.quantity AS BIGINT) AS opening,
    CASE WHEN r.product_id IS NULL OR r.type IS NULL OR r.type = '' OR r.quantity IS NULL OR r.quantity <= 0 THEN 'invalid'
         WHEN p.id IS NULL THEN 'not_found'
         WHEN r.type NOT IN ('in', 'out') THEN 'invalid_type' END AS local_status
  FROM req r LEFT JOIN products p ON p.id = r.product_id),
steps AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY received_at, seq) AS k FROM checked
          WHERE local_status IS NULL OR local_status = 'invalid_type'),
fold(product_id, k, seq, status, after) AS (
  SELECT product_id, k, seq,
    CASE WHEN local_status = 'invalid_type' THEN 'invalid_type' WHEN type = 'out' AND quantity > opening THEN 'insufficient_stock' ELSE 'accepted' END,
    CASE WHEN local_status = 'invalid_type' OR (type = 'out' AND quantity > opening) THEN opening
         WHEN type = 'in' THEN opening + quantity ELSE opening - quantity END
  FROM steps WHERE k = 1
  UNION ALL
  SELECT s.product_id, s.k, s.seq,
    CASE WHEN s.local_status = 'invalid_type' THEN 'invalid_type' WHEN s.type = 'out' AND s.quantity > f.after THEN 'insufficient_stock' ELSE 'accepted' END,
    CASE WHEN s.local_status = 'invalid_type' OR (s.type = 'out' AND s.quantity > f.after) THEN f.after
         WHEN s.type = 'in' THEN f.after + s.quantity ELSE f.after - s.quantity END
  FROM fold f JOIN steps s ON s.product_id = f.product_id AND s.k = f.k + 1)
SELECT seq, product_id, status, after AS balance FROM fold
UNION ALL
SELECT seq, product_id, local_status, NULL FROM checked WHERE local_status IN ('invalid', 'not_found')
ORDER BY seq
