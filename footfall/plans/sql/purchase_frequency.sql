-- uses: numbered_log
WITH buyers AS (
    SELECT join_key, count(*) AS purchases
    FROM numbered_log WHERE activity = 'made_purchase' AND join_key IS NOT NULL GROUP BY join_key
)
SELECT purchases, count(join_key) AS person_count,
       count(join_key) / nullif((SELECT count(*) FROM buyers), 0) AS share
FROM (SELECT unnest(generate_series(1, max(purchases))) AS purchases FROM buyers)
LEFT JOIN buyers USING (purchases)
GROUP BY purchases
