-- uses: signed_up_history
WITH people AS (
    SELECT signed_up,
           max(ts) FILTER (activity = 'started_session' AND ts > signed_up) AS last_session,
           bool_or(activity = 'made_purchase' AND ts > signed_up) AS has_purchased
    FROM signed_up_history
    GROUP BY person, signed_up
), tested AS (
    SELECT *, last_session IS NULL OR last_session < TIMESTAMP '2025-03-02' AS churned FROM people
)
SELECT date_trunc('month', signed_up)::DATE AS signup_month, has_purchased,
       count(*) AS person_count,
       count(*) FILTER (churned) AS churned_count, avg(churned::INTEGER) AS churn_rate,
       avg(last_session::DATE - signed_up::DATE) FILTER (churned) AS mean_days_to_last_session
FROM tested
GROUP BY ALL
