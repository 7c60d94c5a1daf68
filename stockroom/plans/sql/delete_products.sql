WITH ids AS (SELECT id FROM products WHERE price <= 0
  UNION SELECT product_id FROM stock_transactions WHERE product_id NOT IN (SELECT id FROM products)),
n AS (SELECT product_id, count(*) AS c FROM stock_transactions GROUP BY product_id)
SELECT i.id, CASE WHEN p.id IS NOT NULL THEN 'deleted' ELSE 'not_found' END AS status,
  CAST(CASE WHEN p.id IS NOT NULL THEN coalesce(n.c, 0) ELSE 0 END AS BIGINT) AS ledger_rows
FROM ids i LEFT JOIN products p ON p.id = i.id LEFT JOIN n ON n.product_id = i.id WHERE i.id IS NOT NULL ORDER BY i.id
