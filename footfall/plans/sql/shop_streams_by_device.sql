-- uses: shop_hits
SELECT * EXCLUDE (place), (row_number() OVER device)::INTEGER AS activity_occurrence,
       lead(ts) OVER device AS activity_repeated_at
FROM shop_hits
WINDOW device AS (PARTITION BY activity, anonymous_customer_id ORDER BY place)
