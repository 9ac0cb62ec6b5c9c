SELECT md5(coalesce(user_id, '') || '-' || strftime(ts, '%Y-%m-%d %H:%M:%S.%f')) AS activity_id,
       user_id AS anonymous_customer_id, customer, event_type AS activity, ts,
       revenue_amount AS revenue_impact, page_url AS link,
       '{' || concat_ws(',',
           '"product_id":' || product_id,
           '"category":' || to_json(category),
           '"utm_source":' || to_json(utm_source)
       ) || '}' AS feature_json,
       row_number() OVER (
           ORDER BY ts, user_id NULLS FIRST, event_type, customer NULLS FIRST,
                    revenue_amount NULLS FIRST, page_url NULLS FIRST, product_id NULLS FIRST,
                    category NULLS FIRST, utm_source NULLS FIRST, latitude NULLS FIRST,
                    longitude NULLS FIRST
       ) AS place
FROM web_events
