SELECT product_id, lower(trim(transaction_type)) AS transaction_type, CAST(created_at AS DATE) AS day, CAST(sum(quantity) AS BIGINT) AS quantity, count(*) AS movements
FROM stock_transactions
GROUP BY ALL
