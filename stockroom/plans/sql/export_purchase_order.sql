WITH f AS (SELECT product_id,
  sum(CASE WHEN lower(trim(transaction_type)) = 'out' AND created_at >= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 30 DAY THEN quantity END) AS out30 FROM stock_transactions GROUP BY product_id)
SELECT coalesce(p.name, '') AS product, coalesce(p.code, '') AS code, coalesce(p.type, '') AS type, CASE WHEN p.brand IS NULL OR p.brand = '' THEN '-' ELSE p.brand END AS brand,
  CAST(p.quantity AS VARCHAR) AS stock, CAST(CASE WHEN p.quantity = 0 THEN 100 WHEN p.quantity < 20 THEN 100 - p.quantity ELSE 50 END AS VARCHAR) AS order_qty,
  CAST(coalesce(f.out30, 0) AS VARCHAR) AS sold_30d
FROM products p LEFT JOIN f ON f.product_id = p.id WHERE p.quantity < 50 ORDER BY p.quantity, p.type, p.id
