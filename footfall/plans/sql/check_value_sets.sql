WITH webhook_types AS (
    SELECT unnest(['credit.topup', 'credit.auto_refill', 'credit.gift']) AS expected
), required_models AS (
    SELECT unnest(['varo-mini', 'varo-pro', 'varo-max']) AS expected
), top_paths AS (
    SELECT path, count(*) AS row_count FROM event_data WHERE path IS NOT NULL GROUP BY path
    QUALIFY rank() OVER (ORDER BY count(*) DESC) <= 3
)
SELECT 'event_accepted' AS check_name, event AS value, count(*) AS row_count FROM event_data
WHERE event NOT IN ('$pageview', '$identify', '$pageleave') GROUP BY event
UNION ALL SELECT 'status_forbidden', payment_status, count(*) FROM payment_data
          WHERE payment_status IN ('"failed"', '"refunded"') GROUP BY payment_status
UNION ALL SELECT 'model_required', expected, 0
          FROM required_models ANTI JOIN model_usage ON model = expected
UNION ALL SELECT 'webhook_set_equal', expected, 0
          FROM webhook_types ANTI JOIN payment_data ON webhook_type = expected
UNION ALL SELECT 'webhook_set_equal', webhook_type, count(*) FROM payment_data
          WHERE webhook_type NOT IN (SELECT expected FROM webhook_types) GROUP BY webhook_type
UNION ALL SELECT 'path_most_common', * FROM top_paths WHERE path NOT IN ('/', '/pricing')
