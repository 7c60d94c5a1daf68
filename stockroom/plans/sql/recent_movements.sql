WITH top AS (SELECT * FROM stock_transactions ORDER BY created_at DESC NULLS LAST, id DESC LIMIT 10)
SELECT t.id, t.product_id, t.transaction_type, t.quantity, t.reference_number, t.notes, t.created_by, t.created_at,
  p.name AS product_name, p.code AS product_code, p.type AS product_type, p.brand AS product_brand, p.price AS product_price, p.image AS product_image
FROM top t LEFT JOIN products p ON p.id = t.product_id ORDER BY t.created_at DESC NULLS LAST, t.id DESC
