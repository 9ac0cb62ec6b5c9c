WITH log AS (
    SELECT coalesce(customer, anonymous_customer_id) AS person, activity, ts FROM activity_log
), funnels AS (
    SELECT s.ts, s.ts + INTERVAL 168 HOUR AS deadline, v.ts AS viewed, c.ts AS carted,
           p.ts AS bought
    FROM (SELECT * FROM log WHERE activity = 'started_session') s
    ASOF LEFT JOIN (SELECT * FROM log WHERE activity = 'viewed_product') v
           ON v.person = s.person AND s.ts < v.ts
    ASOF LEFT JOIN (SELECT * FROM log WHERE activity = 'added_to_cart') c
           ON c.person = v.person AND v.ts < c.ts
    ASOF LEFT JOIN (SELECT * FROM log WHERE activity = 'made_purchase') p
           ON p.person = c.person AND c.ts < p.ts
)
SELECT date_trunc('week', ts)::DATE AS week_start, count(*) AS session_count,
       count(*) FILTER (viewed <= deadline) AS viewed_count,
       count(*) FILTER (carted <= deadline) AS carted_count,
       count(*) FILTER (bought <= deadline) AS purchased_count,
       avg((epoch_us(bought) - epoch_us(ts)) / 1e6) FILTER (bought <= deadline)
           AS mean_seconds_to_purchase
FROM funnels
GROUP BY ALL
