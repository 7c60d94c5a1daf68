WITH RECURSIVE req AS (SELECT DISTINCT * FROM movement_requests),
batches AS (SELECT batch_id, min(seq) AS batch_order FROM req GROUP BY batch_id),
ordered AS (SELECT batch_id, row_number() OVER (ORDER BY batch_order) AS b FROM batches),
checked AS (
  SELECT r.seq, r.batch_id, r.product_id, r.type, CAST(r.quantity AS BIGINT) AS q, CAST(p.quantity AS BIGINT) AS opening, o.b,
    CAST(row_number() OVER (PARTITION BY r.batch_id ORDER BY r.seq) - 1 AS INTEGER) AS position,
    CASE WHEN r.product_id IS NULL OR r.type IS NULL OR r.type = '' OR r.quantity IS NULL OR r.quantity <= 0 THEN 'invalid'
         WHEN p.id IS NULL THEN 'not_found'
         WHEN r.type NOT IN ('in', 'out') THEN 'invalid_type' END AS local_status
  FROM req r JOIN ordered o ON o.batch_id = r.batch_id LEFT JOIN products p ON p.id = r.product_id),
doomed AS (SELECT batch_id, bool_or(local_status IS NOT NULL) AS doomed FROM checked GROUP BY batch_id),
valid AS (
  SELECT c.*, d.doomed, CASE WHEN c.type = 'out' THEN -c.q ELSE c.q END AS signed,
    coalesce(sum(CASE WHEN c.type = 'out' THEN -c.q ELSE c.q END) OVER (PARTITION BY c.batch_id, c.product_id ORDER BY c.seq
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS pre
  FROM checked c JOIN doomed d ON d.batch_id = c.batch_id WHERE c.local_status IS NULL),
needs AS (
  SELECT b, product_id, any_value(opening) AS opening, bool_or(doomed) AS doomed,
    CAST(max(CASE WHEN type = 'out' THEN q - pre END) AS BIGINT) AS need, CAST(sum(signed) AS BIGINT) AS net
  FROM valid GROUP BY b, product_id),
walk(b, ok, starts, balances) AS (
  SELECT 0, true, CAST([] AS STRUCT(product_id BIGINT, start BIGINT)[]), CAST(MAP {} AS MAP(BIGINT, BIGINT))
  UNION ALL
  SELECT o.b,
    coalesce(bool_and(NOT n.doomed AND (n.need IS NULL OR coalesce(w.balances[n.product_id], n.opening) >= n.need)), false),
    list({'product_id': n.product_id, 'start': coalesce(w.balances[n.product_id], n.opening)}) FILTER (WHERE n.product_id IS NOT NULL),
    CASE WHEN coalesce(bool_and(NOT n.doomed AND (n.need IS NULL OR coalesce(w.balances[n.product_id], n.opening) >= n.need)), false)
         THEN map_concat(w.balances, map_from_entries(list({'key': n.product_id, 'value': coalesce(w.balances[n.product_id], n.opening) + n.net})))
         ELSE w.balances END
  FROM walk w JOIN ordered o ON o.b = w.b + 1 LEFT JOIN needs n ON n.b = o.b
  GROUP BY o.b, w.balances),
verdicts AS (SELECT b, ok FROM walk WHERE b > 0),
starts AS (SELECT b, s.product_id, s.start FROM walk, unnest(starts) AS t(s) WHERE b > 0),
steps AS (
  SELECT v.*, st.start, row_number() OVER (PARTITION BY v.b, v.product_id ORDER BY v.seq) AS k
  FROM valid v JOIN starts st ON st.b = v.b AND st.product_id = v.product_id),
fold(b, product_id, k, seq, refused, before, after) AS (
  SELECT b, product_id, k, seq, type = 'out' AND q > start, start,
    CASE WHEN type = 'out' AND q > start THEN start ELSE start + signed END
  FROM steps WHERE k = 1
  UNION ALL
  SELECT s.b, s.product_id, s.k, s.seq, s.type = 'out' AND s.q > f.after, f.after,
    CASE WHEN s.type = 'out' AND s.q > f.after THEN f.after ELSE f.after + s.signed END
  FROM fold f JOIN steps s ON s.b = f.b AND s.product_id = f.product_id AND s.k = f.k + 1),
outcomes AS (
  SELECT seq, CASE WHEN refused THEN 'insufficient_stock' ELSE 'accepted' END AS status,
    CASE WHEN refused THEN NULL ELSE before END AS previous_quantity, CASE WHEN refused THEN NULL ELSE after END AS new_quantity,
    CASE WHEN refused THEN before END AS available
  FROM fold
  UNION ALL
  SELECT seq, local_status, NULL, NULL, NULL FROM checked WHERE local_status IS NOT NULL)
SELECT c.batch_id, c.seq, c.position, c.product_id, o.status, v.ok AS committed,
  CAST(o.previous_quantity AS BIGINT) AS previous_quantity, CAST(o.new_quantity AS BIGINT) AS new_quantity, CAST(o.available AS BIGINT) AS available
FROM checked c JOIN outcomes o ON o.seq = c.seq JOIN verdicts v ON v.b = c.b
ORDER BY c.seq
