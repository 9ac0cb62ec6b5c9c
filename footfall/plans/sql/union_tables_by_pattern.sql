SELECT * EXCLUDE (received_at) REPLACE (total_amount::DECIMAL(12, 2) AS total_amount)
FROM (
    SELECT 'event_data' AS source_relation, * FROM event_data
    UNION ALL BY NAME SELECT 'payment_data' AS source_relation, * FROM payment_data
    UNION ALL BY NAME SELECT 'signed_up_data' AS source_relation, * FROM signed_up_data
)
