WITH fixes AS (
    SELECT DISTINCT user_id, ts, radians(latitude) AS lat, radians(longitude) AS lon
    FROM web_events
    WHERE user_id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
      AND isfinite(latitude + longitude)
), moves AS (
    SELECT *, lag(lat) OVER device AS from_lat, lag(lon) OVER device AS from_lon
    FROM fixes
    WINDOW device AS (PARTITION BY user_id ORDER BY ts, lat, lon)
), hops AS (
    SELECT user_id, 2 * 3961 * asin(sqrt(least(1,
               pow(sin((lat - from_lat) / 2), 2)
               + cos(from_lat) * cos(lat) * pow(sin((lon - from_lon) / 2), 2)
           ))) AS miles
    FROM moves WHERE from_lat IS NOT NULL
)
SELECT user_id, count(*) AS hop_count, sum(miles) AS total_miles, sum(miles) * 1.60934 AS total_km,
       max(miles) * 1.60934 AS longest_hop_km
FROM hops
GROUP BY user_id
