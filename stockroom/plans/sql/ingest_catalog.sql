WITH tmap AS (SELECT rtrim(lower(type)) AS k, min(type) AS canon FROM products WHERE type IS NOT NULL GROUP BY 1), bmap AS (SELECT rtrim(lower(brand)) AS k, min(brand) AS canon FROM products WHERE brand IS NOT NULL GROUP BY 1)
SELECT p.id, p.name, p.code, m.canon AS type, b.canon AS brand, p.price, p.quantity, p.image, p.created_at, p.updated_at
FROM products p LEFT JOIN tmap m ON m.k = rtrim(lower(p.type)) LEFT JOIN bmap b ON b.k = rtrim(lower(p.brand)) ORDER BY p.id
