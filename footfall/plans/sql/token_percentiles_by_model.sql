SELECT *, quantile_cont(prompt_token::DOUBLE, 0.5) OVER (PARTITION BY model) AS model_median,
       quantile_cont(prompt_token::DOUBLE, 0.95) OVER (PARTITION BY model) AS model_p95,
       CASE WHEN prompt_token > 0 THEN ln(prompt_token) END AS log_prompt
FROM (SELECT DISTINCT uuid, model, prompt_token FROM model_usage)
