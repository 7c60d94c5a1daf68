SELECT id, product_id, lower(trim(transaction_type)) AS transaction_type, quantity, reference_number, notes, created_by, created_at,
  strftime(created_at, '%Y-%m') AS month FROM stock_transactions WHERE lower(trim(transaction_type)) IN ('in', 'out') ORDER BY id
