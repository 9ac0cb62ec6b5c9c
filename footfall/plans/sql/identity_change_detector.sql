-- uses: revealing_events
SELECT anonymous_customer_id, max(ts) AS last_identity_event,
       count(DISTINCT customer) AS customer_count,
       string_agg(DISTINCT customer, ', ' ORDER BY customer) AS customers,
       count(*) AS total_identity_events
FROM revealing_events
GROUP BY anonymous_customer_id
