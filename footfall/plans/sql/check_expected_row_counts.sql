-- uses: unpivot_usage
WITH counts AS (
    SELECT 'unpivot_total' AS check_name, NULL::VARCHAR AS group_value,
           (SELECT count(*) FROM unpivot_usage) AS row_count,
           (SELECT 4 * count(*) FROM model_usage) AS expected_count
    UNION ALL
    SELECT 'complete_attributes', strftime(ts, '%Y-%m-%d'), count(value), 4 * count(call)
    FROM (
        SELECT ts, value, NULL AS call FROM unpivot_usage WHERE value IS NOT NULL
        UNION ALL SELECT ts, NULL, 1 FROM model_usage
    )
    GROUP BY 2
    UNION ALL
    SELECT 'weekly_periods', customer, count(*), 4
    FROM subscriptions
    WHERE billing_cycle = 'weekly' AND strftime(started_on, '%Y-%m') = '2025-02'
    GROUP BY customer
)
SELECT *, row_count = expected_count AS passed FROM counts
