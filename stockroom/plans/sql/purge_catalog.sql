SELECT CAST(count(*) AS BIGINT) AS deleted_count FROM products
