WITH located AS (
    SELECT activity_id, ts, timezone('America/Los_Angeles', timezone('UTC', ts)) AS local_ts,
           DATE '2025-03-31' AS today
    FROM activity_log
)
SELECT activity_id, local_ts, hour(local_ts)::INTEGER AS local_hour,
       (local_ts + INTERVAL 12 HOUR)::DATE AS nearest_day,
       epoch(date_trunc('second', ts))::BIGINT AS epoch_seconds,
       date_trunc('second', ts) AS epoch_ts,
       (today - local_ts::DATE)::INTEGER AS days_since,
       ((today - date_trunc('week', local_ts)::DATE) // 7)::INTEGER AS weeks_since,
       date_diff('month', local_ts::DATE, today)::INTEGER AS months_since,
       date_diff('quarter', local_ts::DATE, today)::INTEGER AS quarters_since
FROM located
