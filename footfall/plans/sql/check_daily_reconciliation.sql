-- uses: deduplicate_payments
WITH a AS (
    SELECT created_at::DATE AS date_day, count(*) AS entries, count(DISTINCT email) AS customers,
           sum(total_amount)::DECIMAL(28, 4) AS amount
    FROM deduplicate_payments GROUP BY ALL
), b AS (
    SELECT created_at::DATE AS date_day, count(*) AS entries, count(DISTINCT email) AS customers,
           sum(total_amount)::DECIMAL(28, 4) AS amount
    FROM payment_ledger GROUP BY ALL
), compared AS (
    SELECT unnest(['row_count', 'customer_count', 'amount_absolute', 'amount_percent'])
           AS check_name,
           date_day, coalesce(unnest([a.entries, a.customers, a.amount, a.amount]), 0) AS value_a,
           coalesce(unnest([b.entries, b.customers, b.amount, b.amount]), 0) AS value_b
    FROM a FULL JOIN b USING (date_day)
    WHERE date_day IS NOT NULL
)
SELECT check_name, date_day, value_a::DECIMAL(38, 4) AS value_a, value_b::DECIMAL(38, 4) AS value_b
FROM compared
WHERE abs(value_a - value_b) > CASE check_name
    WHEN 'amount_absolute' THEN 0.50
    WHEN 'amount_percent' THEN 0.05 * abs(value_b)
    ELSE 0
END
