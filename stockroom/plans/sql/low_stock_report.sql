WITH f AS (SELECT product_id, max(CASE WHEN lower(trim(transaction_type)) = 'in' THEN created_at END) AS last_in,
  sum(CASE WHEN lower(trim(transaction_type)) = 'out' AND created_at >= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 30 DAY THEN quantity END) AS out30 FROM stock_transactions GROUP BY product_id)
SELECT p.id, p.name, p.code, p.type, p.brand, p.price, p.quantity, p.image, p.created_at,
  CAST(CASE WHEN p.quantity = 0 THEN 100 WHEN p.quantity < 20 THEN 100 - p.quantity ELSE 50 END AS INTEGER) AS suggested_order_qty,
  f.last_in AS last_restock_date, CAST(coalesce(f.out30, 0) AS BIGINT) AS out_last_30_days,
  CASE WHEN p.quantity = 0 THEN 'out_of_stock' WHEN p.quantity < 20 THEN 'critical' ELSE 'low' END AS severity
FROM products p LEFT JOIN f ON f.product_id = p.id WHERE p.quantity < 50 ORDER BY p.quantity, p.type, p.id
