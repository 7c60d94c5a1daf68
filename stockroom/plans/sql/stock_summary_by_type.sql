WITH g AS (SELECT min(type) AS type, count(*) AS n, sum(quantity) AS q, sum(price * quantity) AS v, sum(price) AS s, count(price) AS np,
  min(quantity) AS mn, max(quantity) AS mx FROM products GROUP BY rtrim(lower(type)))
SELECT type, CAST(n AS BIGINT) AS product_count, CAST(q AS BIGINT) AS total_quantity, CAST(v AS DECIMAL(31,2)) AS total_value,
  CAST(CAST(sign(s) * ((2 * abs(CAST(s * 100 AS HUGEINT)) * 10000 + np) // (2 * np)) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(14,6)) AS avg_price, mn AS min_quantity, mx AS max_quantity
FROM g ORDER BY total_value DESC NULLS LAST, type
