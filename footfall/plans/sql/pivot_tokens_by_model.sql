SELECT email,
       count(*) FILTER (model = 'varo-mini') AS calls_varo_mini,
       count(*) FILTER (model = 'varo-pro') AS calls_varo_pro,
       count(*) FILTER (model = 'kelm-7') AS calls_kelm_7,
       count(*) FILTER (model = 'osk''a-beta') AS calls_oska_beta,
       coalesce(sum(prompt_token) FILTER (model = 'varo-mini'), 0)::BIGINT AS tokens_varo_mini,
       coalesce(sum(prompt_token) FILTER (model = 'varo-pro'), 0)::BIGINT AS tokens_varo_pro,
       coalesce(sum(prompt_token) FILTER (model = 'kelm-7'), 0)::BIGINT AS tokens_kelm_7,
       coalesce(sum(prompt_token) FILTER (model = 'osk''a-beta'), 0)::BIGINT AS tokens_oska_beta,
       count(DISTINCT ts::DATE) FILTER (model = 'varo-mini') AS days_varo_mini,
       count(DISTINCT ts::DATE) FILTER (model = 'varo-pro') AS days_varo_pro,
       count(DISTINCT ts::DATE) FILTER (model = 'kelm-7') AS days_kelm_7,
       count(DISTINCT ts::DATE) FILTER (model = 'osk''a-beta') AS days_oska_beta
FROM model_usage
GROUP BY email
