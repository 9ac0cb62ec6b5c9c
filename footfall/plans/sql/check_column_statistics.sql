WITH measures AS (
    SELECT model, avg(prompt_token) AS mean, quantile_cont(prompt_token::DOUBLE, 0.5) AS median,
           quantile_cont(prompt_token::DOUBLE, 0.95) AS quantile_95,
           stddev_samp(prompt_token) AS stdev,
           min(prompt_token)::DOUBLE AS min, max(prompt_token)::DOUBLE AS max,
           sum(prompt_token)::DOUBLE AS sum,
           (coalesce(sum(prompt_token), 0) + coalesce(sum(completion_tokens), 0))::DOUBLE
               AS token_total
    FROM model_usage GROUP BY model
), bounds(check_name, low, high) AS (
    VALUES ('mean', 300, 900), ('median', 200, 500), ('quantile_95', 1000, 3000),
           ('stdev', 100, 2000), ('min', 0, 50), ('max', 1000, 32000), ('sum', 1000, 5000000),
           ('token_total', 1000000, 1000000)
)
SELECT check_name, model, observed
FROM (UNPIVOT measures ON COLUMNS(* EXCLUDE (model)) INTO NAME check_name VALUE observed)
JOIN bounds USING (check_name)
WHERE observed NOT BETWEEN low AND high
