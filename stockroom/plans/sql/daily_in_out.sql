SELECT CAST(created_at AS DATE) AS date,
  CAST(coalesce(sum(CASE WHEN lower(trim(transaction_type)) = 'in' THEN quantity END), 0) AS BIGINT) AS stock_in,
  CAST(coalesce(sum(CASE WHEN lower(trim(transaction_type)) = 'out' THEN quantity END), 0) AS BIGINT) AS stock_out
FROM stock_transactions WHERE lower(trim(transaction_type)) IN ('in', 'out') GROUP BY 1 ORDER BY date NULLS FIRST
