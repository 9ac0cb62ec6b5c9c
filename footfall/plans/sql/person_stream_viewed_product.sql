-- uses: shop_hits, identity_time_windows
WITH resolved AS (
    SELECT h.* REPLACE (coalesce(h.customer, w.customer) AS customer)
    FROM shop_hits h
    LEFT JOIN identity_time_windows w
           ON w.anonymous_customer_id = h.anonymous_customer_id
          AND w.window_start < h.ts AND h.ts <= w.window_end
    WHERE h.activity = 'viewed_product'
)
SELECT * EXCLUDE (place), (row_number() OVER person)::INTEGER AS activity_occurrence,
       lead(ts) OVER person AS activity_repeated_at
FROM resolved
WINDOW person AS (PARTITION BY coalesce(customer, anonymous_customer_id) ORDER BY place)
