-- uses: person_stream_started_session, activity_stream_build
WITH cohort AS (
    SELECT * FROM person_stream_started_session WHERE activity_occurrence = 1
), nexts AS (
    SELECT c.activity_id AS cohort_id, t.*, (t.ts::DATE - c.ts::DATE)::INTEGER AS day_count
    FROM cohort c
    JOIN activity_stream_build t
      ON coalesce(t.customer, t.anonymous_customer_id)
          = coalesce(c.customer, c.anonymous_customer_id)
     AND t.ts > c.ts
    QUALIFY row_number() OVER (
        PARTITION BY c.activity_id, t.activity ORDER BY t.ts, t.activity_id
    ) = 1
)
SELECT c.*,
       s.activity_id AS signed_up_activity_id, s.ts AS signed_up_timestamp,
       s.feature_json AS signed_up_features, s.activity_occurrence AS signed_up_occurrence,
       (s.ts IS NOT NULL)::INTEGER AS signed_up_occurred, s.day_count AS days_to_signed_up,
       u.activity_id AS used_model_activity_id, u.ts AS used_model_timestamp,
       u.feature_json AS used_model_features, u.activity_occurrence AS used_model_occurrence,
       (u.ts IS NOT NULL)::INTEGER AS used_model_occurred, u.day_count AS days_to_used_model
FROM cohort c
LEFT JOIN nexts s ON s.cohort_id = c.activity_id AND s.activity = 'signed_up'
LEFT JOIN nexts u ON u.cohort_id = c.activity_id AND u.activity = 'used_model'
