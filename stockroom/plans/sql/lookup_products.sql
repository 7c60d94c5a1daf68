SELECT id, name, code, type, brand, price, quantity, image, created_at, updated_at FROM products
WHERE id IN (SELECT product_id FROM stock_transactions) ORDER BY id
