WITH tmap AS (SELECT rtrim(lower(type)) AS k, min(type) AS canon FROM products WHERE type IS NOT NULL GROUP BY 1), bmap AS (SELECT rtrim(lower(brand)) AS k, min(brand) AS canon FROM products WHERE brand IS NOT NULL GROUP BY 1), sold AS (SELECT product_id, sum(quantity) AS total_sold, count(*) AS n FROM stock_transactions WHERE lower(trim(transaction_type)) = 'out' GROUP BY product_id),
bs AS (SELECT m.canon AS type, b.canon AS brand, CAST(count(*) AS BIGINT) AS product_count, CAST(coalesce(sum(s.total_sold), 0) AS BIGINT) AS total_sold,
  CAST(coalesce(sum(s.total_sold * p.price), 0) AS DECIMAL(31,2)) AS total_value
FROM products p LEFT JOIN sold s ON s.product_id = p.id JOIN tmap m ON m.k = rtrim(lower(p.type)) JOIN bmap b ON b.k = rtrim(lower(p.brand))
WHERE p.brand IS NOT NULL AND rtrim(lower(p.brand)) <> '' GROUP BY m.canon, b.canon)
SELECT * FROM bs ORDER BY type, total_value DESC, brand
