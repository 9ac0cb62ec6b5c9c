WITH views AS (
    SELECT ts FROM event_data WHERE event = '$pageview' AND ts IS NOT NULL
), expected AS (
    SELECT 'every_day' AS check_name, INTERVAL 1 DAY AS length,
           unnest(generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 DAY)) AS period_start
    FROM views
    UNION ALL SELECT 'every_hour', INTERVAL 1 HOUR,
                     unnest(range(DATE '2025-01-01', DATE '2025-02-01', INTERVAL 1 HOUR))
    UNION ALL SELECT 'every_6_hours', INTERVAL 6 HOUR,
                     unnest(range(DATE '2024-10-01', DATE '2025-04-01', INTERVAL 6 HOUR))
)
SELECT check_name, period_start
FROM expected
ANTI JOIN views ON ts >= period_start AND ts < period_start + length
WHERE NOT (check_name = 'every_day' AND strftime(period_start, '%m-%d') = '12-25')
