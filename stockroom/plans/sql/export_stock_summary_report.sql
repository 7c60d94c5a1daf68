WITH tmap AS (SELECT rtrim(lower(type)) AS k, min(type) AS canon FROM products WHERE type IS NOT NULL GROUP BY 1),
g AS (SELECT rtrim(lower(type)) AS k, count(*) AS n, sum(quantity) AS q, sum(price * quantity) AS v, sum(price) AS s, count(price) AS np,
  min(quantity) AS mn, max(quantity) AS mx FROM products GROUP BY 1),
body AS (SELECT 0 AS part, m.canon AS type, CAST(n AS VARCHAR) AS count, coalesce(CAST(q AS VARCHAR), '') AS qty,
  coalesce(CAST(CAST(v AS DECIMAL(38,2)) AS VARCHAR), '') AS value, coalesce(CAST(CAST(CAST(CAST(sign(s) * ((2 * abs(CAST(s * 100 AS HUGEINT)) * 10000 + np) // (2 * np)) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(14,6)) AS DECIMAL(38,2)) AS VARCHAR), '') AS avg_price,
  coalesce(CAST(mn AS VARCHAR), '') AS min_qty, coalesce(CAST(mx AS VARCHAR), '') AS max_qty, v FROM g LEFT JOIN tmap m ON m.k = g.k),
total AS (SELECT 1 AS part, 'Total' AS type, CAST(count(*) AS VARCHAR) AS count, CAST(coalesce(sum(quantity), 0) AS VARCHAR) AS qty,
  coalesce(CAST(CAST(sum(price * quantity) AS DECIMAL(38,2)) AS VARCHAR), '0.00') AS value, '' AS avg_price, '' AS min_qty, '' AS max_qty, NULL AS v FROM products)
SELECT type, count, qty, value, avg_price, min_qty, max_qty FROM (SELECT * FROM body UNION ALL SELECT * FROM total)
ORDER BY part, v DESC NULLS LAST, type
