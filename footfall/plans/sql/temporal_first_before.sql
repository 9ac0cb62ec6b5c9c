-- uses: numbered_log
SELECT c.*,
       t.activity_id AS target_activity_id, t.ts AS target_timestamp,
       t.feature_json AS target_features, t.activity_occurrence AS target_occurrence,
       (c.ts::DATE - t.ts::DATE)::INTEGER AS days_since_target,
       (t.ts IS NOT NULL)::INTEGER AS target_occurred
FROM (SELECT * FROM numbered_log WHERE activity = 'made_purchase') c
LEFT JOIN (SELECT * FROM numbered_log WHERE activity = 'clicked_campaign') t
       ON t.join_key = c.join_key AND t.activity_occurrence = 1
      AND t.ts < c.ts AND t.ts >= c.ts - INTERVAL 720 HOUR
QUALIFY row_number() OVER (PARTITION BY c.activity_id ORDER BY t.ts, t.activity_id) = 1
