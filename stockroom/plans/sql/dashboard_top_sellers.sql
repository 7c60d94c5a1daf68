WITH sold AS (SELECT product_id, sum(quantity) AS total_sold, count(*) AS n FROM stock_transactions WHERE lower(trim(transaction_type)) = 'out' GROUP BY product_id)
SELECT p.id, p.name, p.code, p.type, p.brand, p.price, p.quantity, p.image, CAST(coalesce(s.total_sold, 0) AS BIGINT) AS total_sold,
  CAST(row_number() OVER (ORDER BY coalesce(s.total_sold, 0) DESC, p.id) AS INTEGER) AS rank
FROM products p LEFT JOIN sold s ON s.product_id = p.id ORDER BY rank LIMIT 10
