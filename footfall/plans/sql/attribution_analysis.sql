-- uses: touchpoints
WITH purchases AS (
    SELECT p.revenue_impact,
           coalesce(first(c.channel ORDER BY c.ts, c.activity_id), 'direct') AS first_touch,
           coalesce(last(c.channel ORDER BY c.ts, c.activity_id), 'direct') AS last_touch
    FROM touchpoints p
    LEFT JOIN touchpoints c ON c.activity = 'clicked_campaign' AND c.person = p.person
        AND c.ts < p.ts
    WHERE p.activity = 'made_purchase'
    GROUP BY p.activity_id, p.revenue_impact
)
SELECT attribution_model, channel, count(*) AS purchase_count,
       coalesce(sum(revenue_impact), 0)::DECIMAL(38, 2) AS revenue
FROM purchases UNPIVOT (channel FOR attribution_model IN (first_touch, last_touch))
GROUP BY ALL
