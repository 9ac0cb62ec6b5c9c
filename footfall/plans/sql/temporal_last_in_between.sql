-- uses: numbered_log
SELECT c.*, c.activity_repeated_at AS next_cohort_ts,
       t.activity_id AS target_activity_id, t.ts AS target_timestamp,
       t.feature_json AS target_features, t.activity_occurrence AS target_occurrence,
       (t.ts::DATE - c.ts::DATE)::INTEGER AS days_since_cohort_start,
       (c.activity_repeated_at::DATE - t.ts::DATE)::INTEGER AS days_to_cohort_end,
       (t.ts IS NOT NULL)::INTEGER AS target_occurred
FROM (SELECT * FROM numbered_log WHERE activity = 'started_session') c
LEFT JOIN (SELECT * FROM numbered_log WHERE activity = 'viewed_product') t
       ON t.join_key = c.join_key AND t.ts > c.ts
      AND t.ts < coalesce(c.activity_repeated_at, TIMESTAMP 'infinity')
QUALIFY row_number() OVER (PARTITION BY c.activity_id ORDER BY t.ts DESC, t.activity_id DESC) = 1
