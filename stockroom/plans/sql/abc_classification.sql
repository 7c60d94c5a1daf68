WITH valued AS (
  SELECT p.id, COALESCE(SUM(t.quantity), 0) * ANY_VALUE(p.price) AS sales_value
  FROM products p
  LEFT JOIN stock_transactions t ON t.product_id = p.id AND lower(trim(t.transaction_type, ' ')) = 'out'
  GROUP BY p.id
), ranked AS (
  SELECT *, SUM(GREATEST(sales_value, 0)) OVER (ORDER BY sales_value DESC, id ROWS UNBOUNDED PRECEDING) AS reached,
         SUM(GREATEST(sales_value, 0)) OVER () AS total
  FROM valued
)
SELECT id, sales_value::DECIMAL(38,2), reached::DECIMAL(38,2) AS cumulative_value,
       CASE WHEN reached - GREATEST(sales_value, 0) < total * 0.80 THEN 'A'
            WHEN reached - GREATEST(sales_value, 0) < total * 0.95 THEN 'B' ELSE 'C' END AS class
FROM ranked
