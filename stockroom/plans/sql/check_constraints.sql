SELECT * FROM (
SELECT 'products', 'not_null', 'name', id FROM products WHERE name IS NULL UNION ALL SELECT 'products', 'not_null', 'code', id FROM products WHERE code IS NULL UNION ALL SELECT 'products', 'not_null', 'type', id FROM products WHERE type IS NULL UNION ALL SELECT 'products', 'not_null', 'price', id FROM products WHERE price IS NULL UNION ALL SELECT 'products', 'not_null', 'quantity', id FROM products WHERE quantity IS NULL
UNION ALL SELECT 'products', 'length', 'name', id FROM products WHERE length(name) > 255
UNION ALL SELECT 'products', 'length', 'code', id FROM products WHERE length(code) > 100 UNION ALL SELECT 'products', 'length', 'type', id FROM products WHERE length(type) > 100 UNION ALL SELECT 'products', 'length', 'brand', id FROM products WHERE length(brand) > 100
UNION ALL SELECT 'stock_transactions', 'not_null', 'product_id', id FROM stock_transactions WHERE product_id IS NULL UNION ALL SELECT 'stock_transactions', 'not_null', 'transaction_type', id FROM stock_transactions WHERE transaction_type IS NULL UNION ALL SELECT 'stock_transactions', 'not_null', 'quantity', id FROM stock_transactions WHERE quantity IS NULL
UNION ALL SELECT 'stock_transactions', 'enum', 'transaction_type', id FROM stock_transactions WHERE transaction_type NOT IN ('in', 'out')
UNION ALL SELECT 'stock_transactions', 'length', 'reference_number', id FROM stock_transactions WHERE length(reference_number) > 100
UNION ALL SELECT 'stock_transactions', 'length', 'created_by', id FROM stock_transactions WHERE length(created_by) > 50
UNION ALL SELECT 'users', 'not_null', 'username', id FROM users WHERE username IS NULL UNION ALL SELECT 'users', 'not_null', 'password', id FROM users WHERE password IS NULL UNION ALL SELECT 'users', 'not_null', 'email', id FROM users WHERE email IS NULL
UNION ALL SELECT 'users', 'enum', 'role', id FROM users WHERE role IS NOT NULL AND role NOT IN ('admin', 'staff', 'user')
UNION ALL SELECT 'users', 'length', 'email', id FROM users WHERE length(email) > 100 UNION ALL SELECT 'users', 'length', 'firstname', id FROM users WHERE length(firstname) > 100 UNION ALL SELECT 'users', 'length', 'lastname', id FROM users WHERE length(lastname) > 100
UNION ALL SELECT 'users', 'length', 'username', id FROM users WHERE length(username) > 50
UNION ALL SELECT 'user_requests', 'length', 'email', id FROM user_requests WHERE length(email) > 100
UNION ALL SELECT 'user_requests', 'length', 'username', id FROM user_requests WHERE length(username) > 50
UNION ALL SELECT 'password_resets', 'not_null', 'user_id', id FROM password_resets WHERE user_id IS NULL UNION ALL SELECT 'password_resets', 'not_null', 'token_hash', id FROM password_resets WHERE token_hash IS NULL UNION ALL SELECT 'password_resets', 'not_null', 'expires_at', id FROM password_resets WHERE expires_at IS NULL
UNION ALL SELECT 'products', 'unique', 'code', id FROM products WHERE lower(code) IN (SELECT lower(code) FROM products WHERE code IS NOT NULL GROUP BY lower(code) HAVING count(*) > 1)
UNION ALL SELECT 'users', 'unique', 'username', id FROM users WHERE lower(username) IN (SELECT lower(username) FROM users WHERE username IS NOT NULL GROUP BY lower(username) HAVING count(*) > 1)
UNION ALL SELECT 'users', 'unique', 'email', id FROM users WHERE lower(email) IN (SELECT lower(email) FROM users WHERE email IS NOT NULL GROUP BY lower(email) HAVING count(*) > 1)
UNION ALL SELECT 'stock_transactions', 'fk', 'product_id', id FROM stock_transactions WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products)
UNION ALL SELECT 'password_resets', 'fk', 'user_id', id FROM password_resets WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users)
) AS v(table_name, rule, column_name, row_id) ORDER BY 1, 2, 3, 4
