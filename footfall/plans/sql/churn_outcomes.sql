SELECT email, (NOT bool_or(ts >= '2025-03-01' AND ts < '2025-03-31'))::INTEGER AS churned
FROM model_usage
WHERE email IS NOT NULL
GROUP BY email
HAVING bool_or(ts >= '2025-01-30' AND ts < '2025-03-01')
