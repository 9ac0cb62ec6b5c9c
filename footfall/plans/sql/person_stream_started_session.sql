-- uses: identity_time_windows
WITH starts AS (
    SELECT * FROM event_data
    WHERE event = '$pageview' AND session_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY ts, uuid) = 1
), resolved AS (
    SELECT uuid AS activity_id, distinct_id AS anonymous_customer_id,
           coalesce(hash_email, w.customer) AS customer, 'started_session' AS activity, ts,
           NULL::DECIMAL(12, 2) AS revenue_impact, path AS link,
           json_object('session_id', session_id)::VARCHAR AS feature_json
    FROM starts
    LEFT JOIN identity_time_windows w
           ON w.anonymous_customer_id = distinct_id AND w.window_start < ts AND ts <= w.window_end
)
SELECT *, (row_number() OVER person)::INTEGER AS activity_occurrence,
       lead(ts) OVER person AS activity_repeated_at
FROM resolved
WINDOW person AS (PARTITION BY coalesce(customer, anonymous_customer_id) ORDER BY ts, activity_id)
