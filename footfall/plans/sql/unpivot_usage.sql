SELECT uuid, ts, 'apiinitiated' AS field_name, apiinitiated::VARCHAR AS value FROM model_usage
UNION ALL SELECT uuid, ts, 'model', model FROM model_usage
UNION ALL SELECT uuid, ts, 'completion_tokens', completion_tokens::VARCHAR FROM model_usage
UNION ALL SELECT uuid, ts, 'prompt_token', prompt_token::VARCHAR FROM model_usage
