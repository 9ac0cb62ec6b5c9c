-- uses: dim_customers
-- The history after its first run.
SELECT customer, TIMESTAMP '2025-04-01' AS valid_from, NULL::TIMESTAMP AS valid_to,
       signed_up_at, device_count, purchase_count, lifetime_revenue
FROM dim_customers
