-- uses: activity_stream_build
WITH keyed AS (
    SELECT *, coalesce(customer, anonymous_customer_id) AS join_key FROM activity_stream_build
)
SELECT c.*, t.activity_id AS target_activity_id, t.ts AS target_timestamp,
       t.feature_json AS target_features, t.activity_occurrence AS target_occurrence,
       (t.ts::DATE - c.ts::DATE)::INTEGER AS days_to_target,
       (t.ts IS NOT NULL)::INTEGER AS target_occurred
FROM (SELECT * FROM keyed WHERE activity = 'signed_up' AND activity_occurrence = 1) c
LEFT JOIN (SELECT * FROM keyed WHERE activity = 'used_model') t
       ON t.join_key = c.join_key AND t.ts > c.ts
QUALIFY row_number() OVER (PARTITION BY c.activity_id ORDER BY t.ts, t.activity_id) = 1
