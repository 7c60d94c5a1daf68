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
  FROM need n LEFT JOIN highest h ON h.prefix = n.prefix),
gen_codes AS (SELECT seq, prefix, CASE WHEN number <= 9999 THEN prefix || lpad(CAST(number AS VARCHAR), 4, '0')
                         ELSE prefix || '-' || CAST(number AS VARCHAR) END AS code
FROM numbered),
creates AS (SELECT * FROM product_requests WHERE action = 'create'),
batches AS (SELECT batch_id, min(seq) AS batch_order FROM creates GROUP BY batch_id),
placed AS (
  SELECT c.*, b.batch_order, CAST(row_number() OVER (PARTITION BY c.batch_id ORDER BY c.seq) - 1 AS INTEGER) AS position,
    c.name IS NULL OR c.name = '' OR c.type IS NULL OR c.type = '' OR c.brand IS NULL OR c.brand = ''
      OR c.price IS NULL OR c.price = 0 OR c.quantity IS NULL AS bad
  FROM creates c JOIN batches b ON b.batch_id = c.batch_id),
verdicts AS (SELECT batch_id, min(CASE WHEN bad THEN position END) AS first_invalid FROM placed GROUP BY batch_id),
coded AS (
  SELECT p.*, v.first_invalid, CASE WHEN p.code IS NULL OR p.code = '' THEN g.code ELSE p.code END AS final_code
  FROM placed p JOIN verdicts v ON v.batch_id = p.batch_id LEFT JOIN gen_codes g ON g.seq = p.seq),
ranked AS (
  SELECT *, CASE WHEN first_invalid IS NULL THEN row_number() OVER (PARTITION BY first_invalid IS NULL, lower(final_code) ORDER BY batch_order, seq) END AS code_rank,
    lower(final_code) IN (SELECT lower(code) FROM products WHERE code IS NOT NULL) AS in_catalog
  FROM coded),
decided AS (
  SELECT *, CASE WHEN first_invalid IS NOT NULL THEN 'batch_invalid'
                 WHEN NOT coalesce(in_catalog, false) AND code_rank = 1 THEN 'inserted' ELSE 'duplicate_code' END AS status
  FROM ranked)
SELECT seq, batch_id, status, first_invalid,
  CASE WHEN status = 'inserted' THEN CAST((SELECT coalesce(max(id), 0) + 1 FROM products) + seq - (SELECT min(seq) FROM creates) AS BIGINT) END AS product_id,
  CASE WHEN first_invalid IS NOT NULL THEN code ELSE final_code END AS code
FROM decided ORDER BY seq
