SELECT 'event_data' AS source, uuid AS activity_id, hash_email AS customer,
       distinct_id AS anonymous_customer_id,
       CASE event WHEN '$pageview' THEN 'viewed_page' WHEN '$identify' THEN 'identify' END
           AS activity,
       ts, path AS feature_path, session_id AS feature_session_id, received_at
FROM event_data
UNION ALL BY NAME
SELECT 'model_usage' AS source, uuid AS activity_id, email AS customer, anonymous_customer_id,
       'used_model' AS activity, ts,
       CASE WHEN apiinitiated THEN 'API' ELSE 'UI' END AS feature_source, model AS feature_model,
       completion_tokens AS feature_completion_tokens, prompt_token AS feature_prompt_tokens,
       received_at
FROM model_usage
UNION ALL BY NAME
SELECT 'payment_data' AS source, unique_id AS activity_id, email AS customer, anonymous_customer_id,
       'purchased_credits' AS activity, created_at AS ts, webhook_type AS feature_webhook_type,
       payment_status AS feature_payment_status, total_amount AS feature_total_amount,
       email AS feature_email, received_at
FROM payment_data
UNION ALL BY NAME
SELECT 'signed_up_data' AS source, unique_id AS activity_id, customer, 'signed_up' AS activity,
       signedup_at AS ts, hash_email AS feature_email
FROM signed_up_data
