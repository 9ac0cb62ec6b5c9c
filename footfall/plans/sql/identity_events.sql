-- uses: revealing_events
SELECT * EXCLUDE (received_at),
       row_number() OVER (
           PARTITION BY anonymous_customer_id, customer ORDER BY ts, activity_id, activity
       )::INTEGER AS identity_sequence
FROM revealing_events
