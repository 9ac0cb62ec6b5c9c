-- uses: numbered_log
SELECT c.*,
       t.activity_id AS target_activity_id, t.ts AS target_timestamp,
       t.feature_json AS target_features, t.activity_occurrence AS target_occurrence,
       (t.ts::DATE - c.ts::DATE)::INTEGER AS days_to_target,
       (t.ts IS NOT NULL)::INTEGER AS target_occurred
FROM (SELECT * FROM numbered_log WHERE activity = 'started_session') c
LEFT JOIN (SELECT * FROM numbered_log WHERE activity = 'made_purchase') t
       ON t.join_key = c.join_key AND t.ts > c.ts AND t.ts <= c.ts + INTERVAL 168 HOUR
QUALIFY row_number() OVER (PARTITION BY c.activity_id ORDER BY t.ts, t.activity_id) = 1
