SELECT CAST(created_at AS DATE) AS date, lower(trim(transaction_type)) AS transaction_type, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM stock_transactions WHERE lower(trim(transaction_type)) IN ('in', 'out') GROUP BY 1, 2 ORDER BY date NULLS FIRST, transaction_type
