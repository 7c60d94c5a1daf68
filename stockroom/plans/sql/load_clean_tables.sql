WITH sized AS (
  SELECT id, lower(code) AS code, COALESCE(length(name) > 255 OR length(code) > 100 OR length(type) > 100 OR length(brand) > 100, FALSE) AS long
  FROM products
), screened AS (
  SELECT id, CASE WHEN long THEN 'too_long' WHEN id > MIN(id) FILTER (NOT long) OVER (PARTITION BY code) THEN 'duplicate_code' END AS reason FROM sized
), movements AS (
  SELECT t.id, CASE WHEN lower(trim(transaction_type, ' ')) NOT IN ('in', 'out') THEN 'invalid_type'
                    WHEN length(reference_number) > 100 OR length(created_by) > 50 THEN 'too_long'
                    WHEN p.id IS NULL THEN 'no_product' END AS reason
  FROM stock_transactions t LEFT JOIN screened p ON p.id = t.product_id AND p.reason IS NULL
)
SELECT 'products' AS table_name, id AS row_id, reason FROM screened WHERE reason IS NOT NULL
UNION ALL
SELECT 'stock_transactions', id, reason FROM movements WHERE reason IS NOT NULL
