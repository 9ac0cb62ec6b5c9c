SELECT * FROM (
    SELECT 'signups' AS check_name, NULL::VARCHAR AS group_value, max(signedup_at) AS most_recent,
           TIMESTAMP '2025-03-31 23:00:00' AS threshold
    FROM signed_up_data
    UNION ALL SELECT 'models', model, max(ts)::DATE::TIMESTAMP, TIMESTAMP '2025-03-25'
              FROM model_usage GROUP BY model
    UNION ALL SELECT 'api_customers', email, max(ts), TIMESTAMP '2025-03-02'
              FROM model_usage WHERE apiinitiated GROUP BY email
)
WHERE most_recent < threshold
