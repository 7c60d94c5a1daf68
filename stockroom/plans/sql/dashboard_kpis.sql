SELECT CAST(coalesce(sum(price * quantity), 0) AS DECIMAL(31,2)) AS total_stock_value,
  CAST(count(*) AS BIGINT) AS total_products, CAST(count(*) FILTER (WHERE quantity < 50) AS BIGINT) AS low_stock_count FROM products
