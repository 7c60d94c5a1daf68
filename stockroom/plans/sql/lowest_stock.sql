SELECT id, name, code, type, brand, price, quantity, image FROM products WHERE quantity < 50 ORDER BY quantity, id LIMIT 10
