SELECT * FROM (
    SELECT 'purchased_credits' AS activity, anonymous_customer_id, email AS customer,
           unique_id AS activity_id, created_at AS ts, received_at
    FROM payment_data
    UNION ALL
    SELECT 'identify', distinct_id, hash_email, uuid, ts, received_at
    FROM event_data WHERE event = '$identify'
)
WHERE anonymous_customer_id IS NOT NULL AND customer IS NOT NULL AND ts IS NOT NULL
