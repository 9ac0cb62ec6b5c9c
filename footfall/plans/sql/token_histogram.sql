WITH calls AS (
    SELECT model,
           CASE WHEN prompt_token < 0 THEN 0 ELSE least(prompt_token // 200 + 1, 21) END AS bucket
    FROM model_usage WHERE prompt_token IS NOT NULL
), grid AS (
    SELECT model, total, unnest(range(22))::INTEGER AS bucket
    FROM (SELECT model, count(*) AS total FROM calls GROUP BY model)
)
SELECT g.model, g.bucket, count(c.bucket) AS call_count, count(c.bucket) / g.total AS share
FROM grid g
LEFT JOIN calls c ON c.model IS NOT DISTINCT FROM g.model AND c.bucket = g.bucket
GROUP BY g.model, g.bucket, g.total
