-- uses: numbered_log
SELECT c.*,
       count(t.ts) AS target_count, min(t.ts) AS first_target_timestamp,
       max(t.ts) AS last_target_timestamp, max(t.activity_occurrence) AS max_target_occurrence,
       coalesce(sum(t.revenue_impact), 0)::DECIMAL(38, 2) AS total_target_revenue,
       (count(t.ts) > 0)::INTEGER AS target_occurred
FROM (SELECT * FROM numbered_log WHERE activity = 'clicked_campaign') c
LEFT JOIN (SELECT * FROM numbered_log WHERE activity = 'made_purchase') t
       ON t.join_key = c.join_key AND t.ts > c.ts AND t.ts <= c.ts + INTERVAL 720 HOUR
GROUP BY ALL
