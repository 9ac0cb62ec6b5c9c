WITH spine AS (
    -- From local midnight, 182 days before the local date at the end.
    SELECT unnest(range(TIMESTAMP '2024-09-30 07:00', TIMESTAMP '2025-04-01', INTERVAL 1 HOUR))
               AS hour_start
)
SELECT hour_start, timezone('America/Los_Angeles', timezone('UTC', hour_start)) AS date_hour,
       count(ts) AS event_count
FROM spine
LEFT JOIN event_data ON date_trunc('hour', ts) = hour_start
GROUP BY hour_start
