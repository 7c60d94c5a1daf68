SELECT c.* FROM stock_transactions c JOIN stock_transactions p ON c.id = p.id + 1
  AND c.product_id = p.product_id AND c.transaction_type = p.transaction_type AND c.quantity = p.quantity
  AND c.reference_number IS NOT DISTINCT FROM p.reference_number
  AND c.created_at >= p.created_at AND c.created_at <= p.created_at + INTERVAL 60 SECOND ORDER BY c.id
