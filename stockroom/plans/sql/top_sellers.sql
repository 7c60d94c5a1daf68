WITH sold AS (SELECT product_id, sum(quantity) AS total_sold, count(*) AS n FROM stock_transactions WHERE lower(trim(transaction_type)) = 'out' GROUP BY product_id)
SELECT CAST(row_number() OVER (ORDER BY s.total_sold DESC, p.id) AS INTEGER) AS rank, p.id, p.name, p.code, p.type, p.brand, p.price,
  p.quantity AS current_stock, p.image, CAST(s.total_sold AS BIGINT) AS total_sold,
  CAST(s.total_sold * p.price AS DECIMAL(31,2)) AS total_sales_value, CAST(s.n AS BIGINT) AS transaction_count
FROM products p JOIN sold s ON s.product_id = p.id WHERE s.total_sold > 0 ORDER BY rank LIMIT 20
