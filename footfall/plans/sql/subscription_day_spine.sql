WITH grid AS (
    SELECT unnest(range(DATE '2024-10-01', DATE '2025-04-01', INTERVAL 1 DAY))::DATE AS date_day,
           plan_name
    FROM (SELECT DISTINCT plan_name FROM subscriptions WHERE plan_name IS NOT NULL)
)
SELECT g.*, count(s.period_id) AS active_periods, count(DISTINCT s.customer) AS active_customers,
       coalesce(sum(s.seats), 0)::BIGINT AS active_seats
FROM grid g
LEFT JOIN subscriptions s ON s.plan_name = g.plan_name AND s.started_on <= g.date_day
                         AND coalesce(s.ended_on, DATE '9999-12-31') > g.date_day
GROUP BY ALL
