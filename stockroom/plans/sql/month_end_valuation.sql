WITH months AS (
  SELECT strftime(m, '%Y-%m') AS month, m + INTERVAL 1 MONTH AS ends
  FROM generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH) t(m)
), since AS (
  SELECT m.month, t.product_id, SUM(CASE lower(trim(t.transaction_type, ' ')) WHEN 'in' THEN t.quantity WHEN 'out' THEN -t.quantity ELSE 0 END) AS net
  FROM months m JOIN stock_transactions t ON t.created_at >= m.ends
  GROUP BY ALL
), balances AS (
  SELECT m.month, p.type, p.price, p.created_at IS NULL OR p.created_at < m.ends AS existed, p.quantity - COALESCE(s.net, 0) AS quantity
  FROM months m CROSS JOIN products p LEFT JOIN since s ON s.month = m.month AND s.product_id = p.id
)
SELECT month, MIN(type) AS type, COUNT(*) FILTER (existed) AS product_count,
       COALESCE(SUM(quantity) FILTER (existed), 0)::BIGINT AS quantity,
       COALESCE(SUM(quantity * price) FILTER (existed), 0)::DECIMAL(38,2) AS value
FROM balances GROUP BY month, rtrim(lower(type), ' ')
