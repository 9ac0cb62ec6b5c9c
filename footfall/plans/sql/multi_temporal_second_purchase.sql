-- uses: numbered_log
WITH cohort AS (
    SELECT * FROM numbered_log WHERE activity = 'made_purchase' AND activity_occurrence = 2
), touches AS (
    SELECT c.activity_id, t.activity_id AS touch_activity_id, t.ts AS touch_timestamp,
           t.feature_json AS touch_features, t.activity_occurrence AS touch_occurrence,
           (t.ts IS NOT NULL)::INTEGER AS touch_occurred,
           (c.ts::DATE - t.ts::DATE)::INTEGER AS days_since_touch
    FROM cohort c
    LEFT JOIN numbered_log t ON t.activity = 'clicked_campaign' AND t.join_key = c.join_key
                            AND t.ts < c.ts AND t.ts >= c.ts - INTERVAL 336 HOUR
    QUALIFY row_number() OVER (
        PARTITION BY c.activity_id ORDER BY t.ts DESC, t.activity_id DESC
    ) = 1
), repeats AS (
    SELECT c.activity_id, count(t.ts) AS repeat_count, min(t.ts) AS repeat_first_timestamp,
           max(t.ts) AS repeat_last_timestamp,
           coalesce(sum(t.revenue_impact), 0)::DECIMAL(38, 2) AS repeat_total_revenue,
           (count(t.ts) > 0)::INTEGER AS repeat_occurred,
           max(t.activity_occurrence) AS repeat_max_occurrence
    FROM cohort c
    LEFT JOIN numbered_log t ON t.activity = 'made_purchase' AND t.join_key = c.join_key
                            AND t.ts > c.ts AND t.ts <= c.ts + INTERVAL 3 MONTH
    GROUP BY c.activity_id
)
SELECT * EXCLUDE (join_key)
FROM cohort JOIN touches USING (activity_id) JOIN repeats USING (activity_id)
