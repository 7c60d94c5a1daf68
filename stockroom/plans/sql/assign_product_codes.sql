WITH need AS (
  SELECT seq, upper(CASE WHEN len(string_split(trim(name), ' ')) > 1
      THEN array_to_string(list_transform(string_split(trim(name), ' ')[1:3], lambda x: substring(x, 1, 1)), '')
      ELSE substring(name, 1, 3) END) AS prefix
  FROM product_requests WHERE action = 'create' AND name IS NOT NULL AND name <> '' AND (code IS NULL OR code = '')),
used AS (
  SELECT upper(code) AS u FROM products WHERE code IS NOT NULL AND code <> ''
  UNION ALL SELECT upper(code) FROM product_requests WHERE code IS NOT NULL AND code <> ''),
parsed AS (
  SELECT u, regexp_extract(u, '^(.*?)(-?)([0-9]+)$', 1) AS stem, regexp_extract(u, '^(.*?)(-?)([0-9]+)$', 2) AS hyphen,
    regexp_extract(u, '^(.*?)(-?)([0-9]+)$', 3) AS digits FROM used),
readings AS (
  SELECT substring(u, 1, length(u) - length(digits) + j) AS prefix, TRY_CAST(substring(digits, j + 1) AS BIGINT) AS number
  FROM parsed, unnest(range(0, length(digits) - 3)) AS t(j) WHERE length(digits) >= 4
  UNION ALL
  SELECT stem, TRY_CAST(digits AS BIGINT) FROM parsed WHERE hyphen = '-' AND length(digits) >= 4),
highest AS (SELECT prefix, max(number) AS hi FROM readings WHERE number IS NOT NULL GROUP BY prefix),
numbered AS (
  SELECT n.seq, n.prefix, coalesce(h.hi, 0) + row_number() OVER (PARTITION BY n.prefix ORDER BY n.seq) AS number
  FROM need n LEFT JOIN highest h ON h.prefix = n.prefix)
SELECT seq, prefix, CASE WHEN number <= 9999 THEN prefix || lpad(CAST(number AS VARCHAR), 4, '0')
                         ELSE prefix || '-' || CAST(number AS VARCHAR) END AS code
FROM numbered ORDER BY seq
