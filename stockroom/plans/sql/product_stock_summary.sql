WITH f AS (SELECT product_id, sum(CASE WHEN lower(trim(transaction_type)) = 'in' THEN quantity END) AS tin,
  sum(CASE WHEN lower(trim(transaction_type)) = 'out' THEN quantity END) AS tout, count(*) AS n FROM stock_transactions GROUP BY product_id)
SELECT p.id, p.name, p.code, p.brand, p.quantity AS current_quantity, CAST(coalesce(f.tin, 0) AS BIGINT) AS total_stock_in,
  CAST(coalesce(f.tout, 0) AS BIGINT) AS total_stock_out, CAST(coalesce(f.n, 0) AS BIGINT) AS total_transactions
FROM products p LEFT JOIN f ON f.product_id = p.id ORDER BY p.id
