SELECT strftime(created_at, '%Y-%m') AS month,
  CAST(coalesce(sum(CASE WHEN lower(trim(transaction_type)) = 'in' THEN quantity END), 0) AS BIGINT) AS stock_in,
  CAST(coalesce(sum(CASE WHEN lower(trim(transaction_type)) = 'out' THEN quantity END), 0) AS BIGINT) AS stock_out
FROM stock_transactions WHERE lower(trim(transaction_type)) IN ('in', 'out') AND created_at >= CAST(CAST(TIMESTAMP '2026-01-01 00:00:00' AS DATE) - INTERVAL 12 MONTH AS TIMESTAMP)
GROUP BY 1 ORDER BY 1
