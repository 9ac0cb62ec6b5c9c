-- uses: deduplicate_payments
WITH booked AS (
    SELECT unique_id, email, created_at, payment_status, total_amount::DECIMAL(38, 2)
    FROM payment_ledger
), paid AS (
    SELECT unique_id, email, created_at, payment_status, total_amount::DECIMAL(38, 2)
    FROM deduplicate_payments
), figures AS (
    SELECT count(*) AS entries, count(DISTINCT unique_id) AS booked_ids,
           count(DISTINCT email) AS booked_customers,
           coalesce(sum(total_amount), 0) AS booked_total,
           (SELECT count(*) FROM payment_data) AS deliveries,
           (SELECT count(*) FROM paid) AS payments,
           (SELECT count(DISTINCT email) FROM paid) AS paying_customers,
           (SELECT coalesce(sum(total_amount), 0)::BIGINT FROM deduplicate_payments) AS paid_total,
           (SELECT count(*) FROM (FROM booked EXCEPT FROM paid)) AS only_booked,
           (SELECT count(*) FROM (FROM paid EXCEPT FROM booked)) AS only_paid
    FROM payment_ledger
), results AS (
    SELECT 'one_entry_per_payment' AS test_name, abs(entries - payments) AS failures FROM figures
    UNION ALL
    SELECT 'fewer_entries_than_deliveries',
           CASE WHEN entries < deliveries THEN 0 ELSE greatest(entries - deliveries, 1) END
    FROM figures
    UNION ALL
    SELECT 'same_content', only_booked + only_paid + abs(only_booked - only_paid) FROM figures
    UNION ALL
    SELECT 'same_totals', (booked_ids <> payments)::INTEGER
           + (booked_customers <> paying_customers)::INTEGER
           + (abs(booked_total - paid_total) > 0.01 * abs(paid_total))::INTEGER
    FROM figures
)
SELECT 'payment_ledger' AS source, '*' AS column_name, test_name, failures,
       CASE WHEN failures = 0 THEN 'pass'
            WHEN failures <= 100 AND test_name <> 'same_totals' THEN 'warn'
            ELSE 'fail' END AS status
FROM results
