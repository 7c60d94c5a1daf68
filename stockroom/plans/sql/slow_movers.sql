WITH sold AS (SELECT product_id, sum(quantity) AS total_sold, count(*) AS n FROM stock_transactions WHERE lower(trim(transaction_type)) = 'out' GROUP BY product_id),
r AS (SELECT p.id, p.name, p.code, p.type, p.brand, p.price, p.quantity, p.image, CAST(coalesce(s.total_sold, 0) AS BIGINT) AS total_sold,
  CAST(date_diff('day', CAST(p.created_at AS DATE), CAST(TIMESTAMP '2026-01-01 00:00:00' AS DATE)) AS INTEGER) AS days_in_inventory
  FROM products p LEFT JOIN sold s ON s.product_id = p.id)
SELECT * FROM r WHERE total_sold < 10 AND days_in_inventory > 30 ORDER BY total_sold, days_in_inventory DESC, id LIMIT 20
