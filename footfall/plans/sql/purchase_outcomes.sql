SELECT coalesce(customer, anonymous_customer_id) AS join_key,
       bool_or(activity = 'made_purchase' AND ts >= '2025-03-01' AND ts < '2025-03-31')::INTEGER
           AS purchased
FROM activity_log
WHERE join_key IS NOT NULL
GROUP BY join_key
HAVING min(ts) < '2025-03-01'
