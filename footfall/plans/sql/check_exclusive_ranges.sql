WITH ranges AS (
    SELECT period_id, customer, coalesce(started_on, DATE '1900-01-01') AS lower_bound,
           coalesce(ended_on, DATE '2099-12-31') AS upper_bound
    FROM subscriptions
), linked AS (
    SELECT *, lead(lower_bound) OVER (
               PARTITION BY customer ORDER BY lower_bound, upper_bound, period_id
           ) AS next_lower_bound
    FROM ranges
), tested AS (
    SELECT 'allowed' AS gaps, *, lower_bound >= upper_bound AS bad_length,
           coalesce(upper_bound > next_lower_bound, false) AS bad_gap FROM linked
    UNION ALL SELECT 'not_allowed', *, lower_bound >= upper_bound,
           coalesce(upper_bound <> next_lower_bound, false) FROM linked
    UNION ALL SELECT 'required', *, lower_bound > upper_bound,
           coalesce(upper_bound >= next_lower_bound, false) FROM linked
)
SELECT * FROM tested WHERE bad_length OR bad_gap
