WITH page AS (
  SELECT t.*, p.name AS product_name, p.code AS product_code, p.brand AS product_brand, p.price AS product_price
  FROM stock_transactions t JOIN products p ON p.id = t.product_id ORDER BY t.created_at DESC NULLS LAST, t.id DESC LIMIT 100)
SELECT coalesce(strftime(created_at, '%b %-d, %Y, %I:%M %p'), '') AS date_time, CASE WHEN product_name IS NULL OR product_name = '' THEN '-' ELSE product_name END AS product, CASE WHEN product_code IS NULL OR product_code = '' THEN '-' ELSE product_code END AS code,
  CASE WHEN product_brand IS NULL OR product_brand = '' THEN '-' ELSE product_brand END AS brand, CASE WHEN product_price IS NULL OR product_price = 0 THEN '0.00' ELSE CAST(CAST(product_price AS DECIMAL(38,2)) AS VARCHAR) END AS price,
  CASE WHEN transaction_type = 'in' THEN 'Stock In' ELSE 'Stock Out' END AS type, CAST(quantity AS VARCHAR) AS quantity,
  CASE WHEN reference_number IS NULL OR reference_number = '' THEN '-' ELSE reference_number END AS reference, CASE WHEN notes IS NULL OR notes = '' THEN '-' ELSE notes END AS notes, CASE WHEN created_by IS NULL OR created_by = '' THEN '-' ELSE created_by END AS created_by
FROM page ORDER BY created_at DESC NULLS LAST, id DESC
