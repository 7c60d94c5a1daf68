SELECT coalesce(strftime(t.created_at, '%Y-%m-%d'), '') AS "Date",
  CASE WHEN p.name IS NULL OR p.name = '' THEN 'Unknown' ELSE p.name END AS "Product", CASE WHEN p.type IS NULL OR p.type = '' THEN '-' ELSE p.type END AS "Type",
  coalesce(t.transaction_type, '') AS "Action", CAST(t.quantity AS VARCHAR) AS "Quantity",
  CASE WHEN p.price IS NULL THEN '' ELSE CAST(CAST(t.quantity * p.price AS DECIMAL(38,2)) AS VARCHAR) END AS "Value", CASE WHEN t.reference_number IS NULL OR t.reference_number = '' THEN '-' ELSE t.reference_number END AS "Reference"
FROM stock_transactions t LEFT JOIN products p ON p.id = t.product_id ORDER BY t.created_at DESC NULLS LAST, t.id DESC LIMIT 50
