SELECT id, name, code, type, brand, price, quantity, image, created_at, updated_at FROM products ORDER BY created_at DESC NULLS LAST, id DESC
