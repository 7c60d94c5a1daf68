SELECT t.id, t.transaction_type, t.quantity, t.reference_number, t.notes, t.created_at, t.created_by,
  p.name AS product_name, p.code AS product_code, p.type AS product_type, p.brand AS product_brand, p.price AS product_price,
  CAST(t.quantity * p.price AS DECIMAL(21,2)) AS transaction_value
FROM stock_transactions t LEFT JOIN products p ON p.id = t.product_id ORDER BY t.created_at DESC NULLS LAST, t.id DESC
