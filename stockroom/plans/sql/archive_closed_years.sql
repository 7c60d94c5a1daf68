SELECT product_id, strftime(created_at, '%Y-%m') AS month, lower(trim(transaction_type, ' ')) AS direction,
       COUNT(*) AS movements, SUM(quantity)::BIGINT AS units
FROM stock_transactions WHERE created_at < TIMESTAMP '2025-01-01 00:00:00'
GROUP BY ALL
