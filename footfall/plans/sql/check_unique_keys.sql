SELECT * FROM (
    SELECT 'event_uuid' AS check_name, uuid AS key_text, NULL::TIMESTAMP AS key_ts,
           NULL::INTEGER AS key_number, count(*) AS row_count
    FROM event_data GROUP BY uuid
    UNION ALL
    SELECT 'web_user_time', user_id, ts, NULL, count(*) FROM web_events GROUP BY user_id, ts
    UNION ALL
    SELECT 'customer_period', customer, NULL, period_no, count(*) FROM subscriptions
    WHERE customer IS NOT NULL AND period_no IS NOT NULL GROUP BY customer, period_no
)
WHERE row_count > 1
