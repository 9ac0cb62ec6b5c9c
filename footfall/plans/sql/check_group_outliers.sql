WITH totals AS (
    SELECT email, coalesce(sum(prompt_token), 0)::BIGINT AS total_tokens
    FROM model_usage WHERE email IS NOT NULL GROUP BY email
), spread AS (
    SELECT *, avg(total_tokens) OVER () AS mean_tokens,
           stddev_samp(total_tokens) OVER () AS stdev_tokens
    FROM totals
)
SELECT *, (total_tokens - mean_tokens) / nullif(stdev_tokens, 0) AS sigma
FROM spread
WHERE abs(sigma) > 3
