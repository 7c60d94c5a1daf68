SELECT strftime(t.created_at, '%Y-%m') AS month, CAST(sum(t.quantity) AS BIGINT) AS total_quantity,
  CAST(sum(t.quantity * p.price) AS DECIMAL(31,2)) AS total_value, CAST(count(DISTINCT t.product_id) AS BIGINT) AS unique_products
FROM stock_transactions t LEFT JOIN products p ON p.id = t.product_id
WHERE lower(trim(t.transaction_type)) = 'out' AND t.created_at >= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 12 MONTH GROUP BY 1 ORDER BY 1
