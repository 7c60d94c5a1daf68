SELECT id, product_id, created_at, lower(trim(transaction_type)) AS direction, quantity,
  CAST(sum(CASE WHEN lower(trim(transaction_type)) = 'in' THEN quantity ELSE -quantity END) OVER (PARTITION BY product_id ORDER BY created_at, id
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_net
FROM stock_transactions WHERE created_at IS NOT NULL AND lower(trim(transaction_type)) IN ('in', 'out') ORDER BY id
