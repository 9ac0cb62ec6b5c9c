-- uses: shop_streams_by_device, revealing_events
WITH firsts AS (
    SELECT * FROM (
        SELECT anonymous_customer_id, customer, ts, activity_id FROM revealing_events
        UNION ALL
        SELECT anonymous_customer_id, customer, ts, activity_id FROM shop_streams_by_device
        WHERE anonymous_customer_id IS NOT NULL AND customer IS NOT NULL
    )
    QUALIFY row_number() OVER (
        PARTITION BY anonymous_customer_id, customer ORDER BY ts, activity_id
    ) = 1
), windows AS (
    SELECT anonymous_customer_id, customer,
           CASE WHEN row_number() OVER device = 1 THEN TIMESTAMP '1970-01-01'
                ELSE ts - INTERVAL 30 MINUTE END AS window_start,
           coalesce(lead(ts) OVER device - INTERVAL 30 MINUTE, TIMESTAMP '2200-01-01') AS window_end
    FROM firsts
    WINDOW device AS (PARTITION BY anonymous_customer_id ORDER BY ts, activity_id, customer)
), keyed AS (
    SELECT h.* REPLACE (coalesce(h.customer, w.customer) AS customer),
           coalesce(h.customer, w.customer, h.anonymous_customer_id) AS join_key
    FROM shop_streams_by_device h
    LEFT JOIN windows w
           ON w.anonymous_customer_id = h.anonymous_customer_id
          AND w.window_start < h.ts AND h.ts <= w.window_end
)
SELECT c.*, count(t.ts) AS target_count, min(t.ts) AS first_target_timestamp,
       max(t.ts) AS last_target_timestamp, max(t.activity_occurrence) AS max_target_occurrence,
       coalesce(sum(t.revenue_impact), 0)::DECIMAL(38, 2) AS total_target_revenue,
       (count(t.ts) > 0)::INTEGER AS target_occurred
FROM (SELECT * FROM keyed WHERE activity = 'made_purchase') c
LEFT JOIN (SELECT * FROM keyed WHERE activity = 'viewed_product') t
       ON t.join_key = c.join_key AND t.ts < c.ts AND t.ts >= c.ts - INTERVAL 14 DAY
GROUP BY ALL
