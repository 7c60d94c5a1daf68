SELECT CAST(count(*) AS BIGINT) AS total_items, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity,
  CAST(coalesce(sum(price * quantity), 0) AS DECIMAL(31,2)) AS total_value FROM products WHERE quantity < 50
