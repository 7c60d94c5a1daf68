SELECT lower(trim(created_by)) AS author, CAST(count(*) AS BIGINT) AS movements,
  CAST(coalesce(sum(CASE WHEN lower(trim(transaction_type)) = 'in' THEN quantity END), 0) AS BIGINT) AS units_in,
  CAST(coalesce(sum(CASE WHEN lower(trim(transaction_type)) = 'out' THEN quantity END), 0) AS BIGINT) AS units_out,
  CAST(count(*) FILTER (WHERE lower(trim(transaction_type)) NOT IN ('in', 'out')) AS BIGINT) AS other_movements,
  CAST(count(DISTINCT product_id) AS BIGINT) AS products
FROM stock_transactions WHERE created_at >= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 30 DAY
GROUP BY 1 ORDER BY movements DESC, author NULLS FIRST
