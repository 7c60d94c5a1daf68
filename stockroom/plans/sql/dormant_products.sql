WITH last AS (SELECT product_id, max(created_at) AS last_movement_at FROM stock_transactions GROUP BY product_id)
SELECT p.id, p.name, p.code, p.type, p.brand, p.quantity, CAST(p.price * p.quantity AS DECIMAL(21,2)) AS value, l.last_movement_at,
  CAST(date_diff('day', CAST(l.last_movement_at AS DATE), CAST(TIMESTAMP '2026-01-01 00:00:00' AS DATE)) AS INTEGER) AS days_since_movement
FROM products p LEFT JOIN last l ON l.product_id = p.id
WHERE l.last_movement_at IS NULL OR l.last_movement_at < TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 90 DAY
ORDER BY value DESC NULLS LAST, p.id
