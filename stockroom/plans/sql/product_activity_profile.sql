WITH f AS (SELECT product_id,
  sum(CASE WHEN lower(trim(transaction_type)) = 'in' THEN quantity END) AS tin, sum(CASE WHEN lower(trim(transaction_type)) = 'out' THEN quantity END) AS tout,
  sum(CASE WHEN lower(trim(transaction_type)) = 'out' AND created_at >= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 30 DAY THEN quantity END) AS out30,
  max(CASE WHEN lower(trim(transaction_type)) = 'in' THEN created_at END) AS last_in, max(created_at) AS last_any FROM stock_transactions GROUP BY product_id)
SELECT p.id, p.quantity, CAST(p.price * p.quantity AS DECIMAL(21,2)) AS value, CAST(coalesce(f.tin, 0) AS BIGINT) AS total_in,
  CAST(coalesce(f.tout, 0) AS BIGINT) AS total_out, CAST(coalesce(f.out30, 0) AS BIGINT) AS out_last_30_days,
  f.last_in AS last_restock_date, f.last_any AS last_movement_at,
  CAST(date_diff('day', CAST(p.created_at AS DATE), CAST(TIMESTAMP '2026-01-01 00:00:00' AS DATE)) AS INTEGER) AS days_in_inventory
FROM products p LEFT JOIN f ON f.product_id = p.id ORDER BY p.id
