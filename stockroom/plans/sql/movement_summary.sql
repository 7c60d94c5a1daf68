SELECT lower(trim(t.transaction_type)) AS transaction_type, CAST(count(*) AS BIGINT) AS transaction_count,
  CAST(sum(t.quantity) AS BIGINT) AS total_quantity, CAST(sum(t.quantity * p.price) AS DECIMAL(31,2)) AS total_value
FROM stock_transactions t LEFT JOIN products p ON p.id = t.product_id
WHERE lower(trim(t.transaction_type)) IN ('in', 'out') GROUP BY 1 ORDER BY 1
