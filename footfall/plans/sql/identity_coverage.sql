-- uses: identity_time_windows
WITH outcomes AS (
    SELECT v.ts::DATE AS activity_date,
           CASE WHEN v.hash_email IS NOT NULL THEN 'own'
                WHEN w.customer IS NOT NULL AND v.ts > '1970-01-01' AND v.ts <= '2200-01-01'
                THEN 'resolved'
                WHEN v.distinct_id IS NULL THEN 'no_id'
                ELSE 'anonymous' END AS outcome
    FROM (SELECT DISTINCT * FROM event_data WHERE event = '$pageview' AND ts IS NOT NULL) v
    LEFT JOIN identity_time_windows w
           ON w.anonymous_customer_id = v.distinct_id AND w.window_start < v.ts
               AND v.ts <= w.window_end
)
SELECT activity_date, count(*) AS view_count,
       count(*) FILTER (outcome = 'own') AS own_count,
       count(*) FILTER (outcome = 'resolved') AS resolved_count,
       count(*) FILTER (outcome = 'anonymous') AS anonymous_count,
       count(*) FILTER (outcome = 'no_id') AS no_id_count,
       count(*) FILTER (outcome IN ('own', 'resolved')) / count(*) AS coverage
FROM outcomes
GROUP BY activity_date
