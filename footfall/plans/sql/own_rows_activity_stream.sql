WITH firsts AS (
    SELECT * FROM activity_log
    WHERE activity IN ('signed_up', 'made_purchase')
      AND anonymous_customer_id IS NOT NULL AND customer IS NOT NULL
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
), resolved AS (
    SELECT a.* EXCLUDE (received_at) REPLACE (coalesce(a.customer, w.customer) AS customer)
    FROM activity_log a
    LEFT JOIN windows w
           ON w.anonymous_customer_id = a.anonymous_customer_id
          AND w.window_start < a.ts AND a.ts <= w.window_end
)
SELECT *, (row_number() OVER person)::INTEGER AS activity_occurrence,
       lead(ts) OVER person AS activity_repeated_at
FROM resolved
WINDOW person AS (
    PARTITION BY activity, coalesce(customer, anonymous_customer_id) ORDER BY ts, activity_id
)
