WITH sold AS (
  SELECT product_id, SUM(quantity) AS units
  FROM stock_transactions
  WHERE lower(trim(transaction_type, ' ')) = 'out' AND created_at >= TIMESTAMP '2025-12-02 00:00:00'
  GROUP BY product_id
), needed AS (
  SELECT p.id, p.quantity, COALESCE(s.units, 0)::BIGINT AS out_last_30_days,
         GREATEST(0, CEIL(COALESCE(s.units, 0) * 14 / 30.0))::BIGINT AS reorder_point
  FROM products p LEFT JOIN sold s ON s.product_id = p.id
)
SELECT *, quantity < reorder_point AS reorder FROM needed
