-- uses: identity_events
SELECT anonymous_customer_id, customer, ts AS identity_timestamp,
       CASE WHEN row_number() OVER device = 1 THEN TIMESTAMP '1970-01-01'
            ELSE ts - INTERVAL 30 MINUTE END AS window_start,
       coalesce(lead(ts) OVER device - INTERVAL 30 MINUTE, TIMESTAMP '2200-01-01') AS window_end
FROM identity_events
WHERE identity_sequence = 1
WINDOW device AS (PARTITION BY anonymous_customer_id ORDER BY ts, activity_id, customer)
