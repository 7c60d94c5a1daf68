WITH f AS (SELECT product_id, count(*) AS n,
  sum(CASE WHEN lower(trim(transaction_type)) = 'in' THEN quantity WHEN lower(trim(transaction_type)) = 'out' THEN -quantity END) AS net FROM stock_transactions GROUP BY product_id)
SELECT coalesce(p.id, f.product_id) AS product_id, p.id IS NOT NULL AS in_catalog, p.quantity AS stored_quantity,
  CAST(coalesce(f.n, 0) AS BIGINT) AS ledger_rows, CAST(coalesce(f.net, 0) AS BIGINT) AS ledger_net,
  CAST(p.quantity - coalesce(f.net, 0) AS BIGINT) AS difference
FROM products p FULL OUTER JOIN f ON f.product_id = p.id ORDER BY 1
