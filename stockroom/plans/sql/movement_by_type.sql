WITH tmap AS (SELECT rtrim(lower(type)) AS k, min(type) AS canon FROM products WHERE type IS NOT NULL GROUP BY 1)
SELECT m.canon AS type, lower(trim(t.transaction_type)) AS transaction_type, CAST(count(*) AS BIGINT) AS transaction_count,
  CAST(sum(t.quantity) AS BIGINT) AS total_quantity, CAST(sum(t.quantity * p.price) AS DECIMAL(31,2)) AS total_value
FROM stock_transactions t LEFT JOIN products p ON p.id = t.product_id LEFT JOIN tmap m ON m.k = rtrim(lower(p.type))
WHERE lower(trim(t.transaction_type)) IN ('in', 'out') GROUP BY 1, 2 ORDER BY type NULLS FIRST, transaction_type
