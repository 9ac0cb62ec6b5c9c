SELECT nullif(user_id, '') AS web_user_id, ts AS web_ts, nullif(event_type, '') AS web_event_type,
       nullif(customer, '') AS web_customer, revenue_amount AS web_revenue_amount,
       nullif(page_url, '') AS web_page_url, product_id AS web_product_id,
       nullif(category, '') AS web_category, nullif(utm_source, '') AS web_utm_source
FROM web_events
