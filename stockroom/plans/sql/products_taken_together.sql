WITH taken AS (
  SELECT DISTINCT batch_id, product_id FROM movement_requests WHERE type = 'out' AND product_id IS NOT NULL
), batches AS (
  SELECT product_id, COUNT(*) AS n FROM taken GROUP BY product_id
), pairs AS (
  SELECT a.product_id, b.product_id AS partner_id, COUNT(*) AS shared_batches
  FROM taken a JOIN taken b ON a.batch_id = b.batch_id AND a.product_id <> b.product_id
  GROUP BY ALL HAVING COUNT(*) >= 2
), scored AS (
  SELECT p.*, shared_batches / (x.n + y.n - shared_batches)::DOUBLE AS similarity
  FROM pairs p JOIN batches x ON x.product_id = p.product_id JOIN batches y ON y.product_id = p.partner_id
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY similarity DESC, partner_id)::INT AS rank FROM scored
)
SELECT product_id, rank, partner_id, shared_batches, similarity FROM ranked WHERE rank <= 5
