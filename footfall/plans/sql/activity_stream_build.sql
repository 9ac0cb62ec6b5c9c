-- uses: staged_deliveries, identity_time_windows
WITH latest AS (
    SELECT * FROM staged_deliveries
    WHERE activity IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY activity, activity_id ORDER BY received_at DESC) = 1
), resolved AS (
    SELECT s.activity_id, s.anonymous_customer_id, coalesce(s.customer, w.customer) AS customer,
           s.activity, s.ts, feature_total_amount::DECIMAL(12, 2) AS revenue_impact,
           feature_path AS link,
           '{' || concat_ws(',',
               '"completion_tokens":' || feature_completion_tokens,
               '"email":' || to_json(feature_email),
               '"model":' || to_json(feature_model),
               '"path":' || to_json(feature_path),
               '"payment_status":' || to_json(feature_payment_status),
               '"prompt_tokens":' || feature_prompt_tokens,
               '"session_id":' || to_json(feature_session_id),
               '"source":' || to_json(feature_source),
               '"total_amount":' || feature_total_amount,
               '"webhook_type":' || to_json(feature_webhook_type)
           ) || '}' AS feature_json
    FROM latest s
    LEFT JOIN identity_time_windows w
           ON w.anonymous_customer_id = s.anonymous_customer_id
          AND w.window_start < s.ts AND s.ts <= w.window_end
)
SELECT *, (row_number() OVER person)::INTEGER AS activity_occurrence,
       lead(ts) OVER person AS activity_repeated_at
FROM resolved
WINDOW person AS (
    PARTITION BY activity, coalesce(customer, anonymous_customer_id) ORDER BY ts, activity_id
)
