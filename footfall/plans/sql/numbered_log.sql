SELECT * EXCLUDE (received_at), (row_number() OVER person)::INTEGER AS activity_occurrence,
       lead(ts) OVER person AS activity_repeated_at,
       coalesce(customer, anonymous_customer_id) AS join_key
FROM activity_log
WINDOW person AS (
    PARTITION BY activity, coalesce(customer, anonymous_customer_id) ORDER BY ts, activity_id
)
