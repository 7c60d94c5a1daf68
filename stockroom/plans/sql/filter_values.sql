SELECT facet, value FROM (
  SELECT 'type' AS facet, min(type) AS value, rtrim(lower(type)) AS k FROM products WHERE type IS NOT NULL GROUP BY rtrim(lower(type))
  UNION ALL
  SELECT 'brand', min(brand), rtrim(lower(brand)) FROM products WHERE brand IS NOT NULL GROUP BY rtrim(lower(brand))
) WHERE k <> '' ORDER BY facet, value
