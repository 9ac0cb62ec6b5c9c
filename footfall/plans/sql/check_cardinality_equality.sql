WITH a AS (SELECT email, count(*) AS num_rows FROM payment_data GROUP BY email),
     b AS (SELECT email, count(*) AS num_rows FROM payment_ledger GROUP BY email)
SELECT 'payment_data' AS source, * FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL SELECT 'payment_ledger', * FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
