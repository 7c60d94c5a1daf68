WITH sold AS (
  SELECT product_id, SUM(quantity) AS units
  FROM stock_transactions
  WHERE lower(trim(transaction_type, ' ')) = 'out' AND created_at >= TIMESTAMP '2025-01-01 00:00:00'
  GROUP BY product_id
), typed AS (
  SELECT MIN(p.type) AS type, COUNT(*) AS product_count, COALESCE(SUM(s.units), 0)::BIGINT AS units_out, AVG(p.quantity) AS avg_balance
  FROM products p LEFT JOIN sold s ON s.product_id = p.id
  GROUP BY rtrim(lower(p.type), ' ')
)
SELECT *, CASE WHEN avg_balance > 0 THEN units_out / 12.0::DOUBLE / product_count / avg_balance END AS turnover FROM typed
