SELECT 'email_filled' AS check_name, uuid FROM model_usage WHERE email IS NULL
UNION ALL SELECT 'embed_device_null', uuid FROM model_usage
          WHERE model = 'nuvo-embed' AND anonymous_customer_id IS NOT NULL
UNION ALL SELECT 'model_not_blank', uuid FROM model_usage WHERE replace(model, ' ', '') = ''
UNION ALL SELECT 'prompt_range', uuid FROM model_usage WHERE prompt_token NOT BETWEEN 0 AND 32000
UNION ALL SELECT 'completion_range', uuid FROM model_usage
          WHERE completion_tokens <= 0 OR completion_tokens >= 8000
UNION ALL SELECT 'email_length', uuid FROM model_usage WHERE length(email) <> 32
UNION ALL SELECT 'model_length', uuid FROM model_usage WHERE length(model) NOT BETWEEN 6 AND 10
