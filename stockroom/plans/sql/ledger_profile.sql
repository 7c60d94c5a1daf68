WITH g AS (SELECT lower(trim(transaction_type)) AS transaction_type, count(*) AS n, sum(quantity) AS s, count(quantity) AS nq,
  min(created_at) AS first_at, max(created_at) AS last_at FROM stock_transactions GROUP BY 1)
SELECT transaction_type, CAST(n AS BIGINT) AS count, CAST(s AS BIGINT) AS total_quantity,
  CAST(CAST(sign(s) * ((2 * abs(CAST(s AS HUGEINT)) * 10000 + nq) // (2 * nq)) AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(14,4)) AS avg_quantity,
  first_at AS earliest_date, last_at AS latest_date FROM g ORDER BY transaction_type
