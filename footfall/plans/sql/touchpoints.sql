SELECT *, coalesce(customer, anonymous_customer_id) AS person,
       CASE WHEN activity <> 'clicked_campaign' THEN NULL
            WHEN NOT coalesce(json_valid(feature_json), false) THEN 'unknown'
            WHEN json_type(feature_json, '$.utm_source') = 'VARCHAR'
            THEN json_extract_string(feature_json, '$.utm_source')
            ELSE 'unknown' END AS channel
FROM activity_log
WHERE activity IN ('clicked_campaign', 'made_purchase')
