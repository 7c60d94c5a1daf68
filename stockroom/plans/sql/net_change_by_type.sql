WITH tmap AS (SELECT rtrim(lower(type)) AS k, min(type) AS canon FROM products WHERE type IS NOT NULL GROUP BY 1),
w AS (SELECT product_id, CASE lower(trim(transaction_type)) WHEN 'in' THEN quantity WHEN 'out' THEN -quantity END AS sq FROM stock_transactions
      WHERE created_at >= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 30 DAY)
SELECT m.canon AS type, CAST(sum(w.sq) AS BIGINT) AS net_change_quantity, CAST(sum(w.sq * p.price) AS DECIMAL(31,2)) AS net_change_value
FROM w LEFT JOIN products p ON p.id = w.product_id LEFT JOIN tmap m ON m.k = rtrim(lower(p.type))
GROUP BY m.canon ORDER BY type NULLS FIRST
