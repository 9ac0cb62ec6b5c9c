WITH daily AS (
    SELECT model, ts::DATE AS date_day, sum(prompt_token)::BIGINT AS daily_total
    FROM model_usage WHERE ts IS NOT NULL GROUP BY ALL HAVING sum(prompt_token) > 0
), changes AS (
    SELECT *, ln(daily_total) - lag(ln(daily_total)) OVER (PARTITION BY model ORDER BY date_day)
               AS log_change
    FROM daily
), trends AS (
    SELECT *, count(log_change) OVER trend AS known, avg(log_change) OVER trend AS mean,
           stddev_samp(log_change) OVER trend AS deviation
    FROM changes
    WINDOW trend AS (PARTITION BY model ORDER BY date_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT model, date_day, daily_total, log_change, (log_change - mean) / nullif(deviation, 0) AS sigma
FROM trends
WHERE date_day BETWEEN DATE '2025-03-18' AND DATE '2025-03-31' AND known = 7 AND deviation >= 1e-9
  AND abs(sigma) > 3
