WITH a AS (
    SELECT unique_id, email, created_at, payment_status,
           total_amount::DECIMAL(38, 2) AS total_amount
    FROM payment_data
), b AS (
    SELECT unique_id, email, created_at, payment_status, round(total_amount, 2)::DECIMAL(38, 2)
    FROM payment_ledger
)
SELECT 'a_minus_b' AS which_diff, * FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL SELECT 'b_minus_a', * FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
