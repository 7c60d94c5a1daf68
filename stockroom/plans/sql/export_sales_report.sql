WITH sold AS (SELECT product_id, sum(quantity) AS total_sold FROM stock_transactions WHERE lower(trim(transaction_type)) = 'out' GROUP BY product_id),
top AS (SELECT row_number() OVER (ORDER BY s.total_sold DESC, p.id) AS rank, p.name, p.type, s.total_sold, s.total_sold * p.price AS value
  FROM products p JOIN sold s ON s.product_id = p.id WHERE s.total_sold > 0)
SELECT CAST(rank AS VARCHAR) AS rank, coalesce(name, '') AS product, coalesce(type, '') AS type, CAST(total_sold AS VARCHAR) AS sold,
  '$' || CAST(CAST(value AS DECIMAL(38,2)) AS VARCHAR) AS value FROM top WHERE rank <= 15 ORDER BY top.rank
