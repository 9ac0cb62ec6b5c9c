SELECT coalesce(customer, anonymous_customer_id) AS person, activity, ts,
       min(ts) FILTER (activity = 'signed_up') OVER (
           PARTITION BY coalesce(customer, anonymous_customer_id)
       ) AS signed_up
FROM activity_log
WHERE coalesce(customer, anonymous_customer_id) IS NOT NULL AND ts < TIMESTAMP '2025-04-01'
QUALIFY signed_up IS NOT NULL
