SELECT CAST(row_number() OVER (ORDER BY price * quantity DESC NULLS LAST, id) AS INTEGER) AS rank, id, name, code, type, brand, price, quantity, image,
  CAST(price * quantity AS DECIMAL(21,2)) AS total_value FROM products ORDER BY rank LIMIT 20
