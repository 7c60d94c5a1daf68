WITH g AS (SELECT count(*) AS n, sum(quantity) AS q, sum(price * quantity) AS v, sum(price) AS s, count(price) AS np FROM products)
SELECT CAST(n AS BIGINT) AS total_products, CAST(q AS BIGINT) AS total_quantity, CAST(v AS DECIMAL(31,2)) AS total_value,
  CASE WHEN np > 0 THEN CAST(CAST(sign(s) * ((2 * abs(CAST(s * 100 AS HUGEINT)) * 10000 + np) // (2 * np)) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(14,6)) END AS avg_price FROM g
