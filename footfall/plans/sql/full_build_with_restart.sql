-- uses: identity_events, identity_change_detector, identity_time_windows, activity_stream_build, person_stream_started_session, conversion_analysis, session_conversion_analysis
SELECT 'stg_event_data' AS model_name, 'staging' AS layer, 'view' AS materialized,
       count(*) AS row_count FROM event_data
UNION ALL SELECT 'stg_model_usage', 'staging', 'view', count(*) FROM model_usage
UNION ALL SELECT 'stg_payment_data', 'staging', 'view', count(*) FROM payment_data
UNION ALL SELECT 'stg_signed_up_data', 'staging', 'view', count(*) FROM signed_up_data
UNION ALL SELECT 'identity_events', 'identity', 'table', count(*) FROM identity_events
UNION ALL SELECT 'identity_change_detector', 'identity', 'table', count(*)
          FROM identity_change_detector
UNION ALL SELECT 'identity_time_windows', 'identity', 'table', count(*) FROM identity_time_windows
UNION ALL SELECT 'activity_stream_build', 'intermediate', 'table', count(*)
          FROM activity_stream_build
UNION ALL SELECT 'person_stream_started_session', 'intermediate', 'table', count(*)
          FROM person_stream_started_session
UNION ALL SELECT 'conversion_analysis', 'mart', 'table', count(*) FROM conversion_analysis
UNION ALL SELECT 'session_conversion_analysis', 'mart', 'table', count(*)
          FROM session_conversion_analysis
