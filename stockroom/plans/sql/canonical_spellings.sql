WITH pairs AS (SELECT 'type' AS facet, type AS raw FROM products UNION ALL SELECT 'brand', brand FROM products),
counted AS (SELECT facet, raw, count(*) AS n FROM pairs WHERE raw IS NOT NULL GROUP BY facet, raw)
SELECT facet, raw AS raw_value, min(raw) OVER (PARTITION BY facet, rtrim(lower(raw))) AS canonical, CAST(n AS BIGINT) AS product_count
FROM counted ORDER BY facet, raw_value
