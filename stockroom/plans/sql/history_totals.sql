SELECT count(*) AS total_transactions,
  coalesce(sum(quantity) FILTER (lower(trim(transaction_type)) = 'in'), 0) AS total_stock_in,
  coalesce(sum(quantity) FILTER (lower(trim(transaction_type)) = 'out'), 0) AS total_stock_out
FROM (SELECT t.id, t.product_id, t.transaction_type, t.quantity, t.reference_number, t.notes, t.created_by, t.created_at,
  p.name AS product_name, p.code AS product_code, p.brand AS product_brand, p.price AS product_price
FROM stock_transactions t JOIN products p ON p.id = t.product_id ORDER BY t.created_at DESC NULLS LAST, t.id DESC LIMIT 100)
