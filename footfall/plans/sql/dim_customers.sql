SELECT customer, min(ts) AS first_seen_at, max(ts) AS last_seen_at,
       min(ts) FILTER (activity = 'signed_up') AS signed_up_at,
       count(DISTINCT anonymous_customer_id) AS device_count,
       count(*) FILTER (activity = 'started_session') AS session_count,
       count(*) FILTER (activity = 'made_purchase') AS purchase_count,
       coalesce(sum(revenue_impact), 0)::DECIMAL(38, 2) AS lifetime_revenue,
       first(link ORDER BY ts, activity_id) FILTER (activity = 'viewed_product')
           AS first_product_link,
       last(activity ORDER BY ts, activity_id) AS last_activity
FROM activity_log
WHERE customer IS NOT NULL
GROUP BY customer
