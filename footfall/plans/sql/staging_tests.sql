-- uses: staging_models
WITH sources AS (
    SELECT unnest(['event_data', 'model_usage', 'payment_data', 'signed_up_data']) AS source
), repeated AS (
    SELECT source, activity_id FROM staging_models
    WHERE activity_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
), results AS (
    SELECT source, 'activity_id' AS column_name, 'unique' AS test_name,
           (SELECT count(*) FROM repeated r WHERE r.source = s.source) AS failures
    FROM sources s
    UNION ALL
    SELECT source, 'activity_id', 'not_null',
           (SELECT count(*) FROM staging_models m WHERE m.source = s.source AND activity_id IS NULL)
    FROM sources s
    UNION ALL
    SELECT source, 'ts', 'not_null',
           (SELECT count(*) FROM staging_models m WHERE m.source = s.source AND ts IS NULL)
    FROM sources s
    UNION ALL
    SELECT source, 'customer', 'not_null',
           (SELECT count(*) FROM staging_models m WHERE m.source = s.source AND customer IS NULL)
    FROM sources s WHERE source <> 'event_data'
)
SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM results
