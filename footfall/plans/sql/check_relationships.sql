SELECT checked.* FROM (
    SELECT 'model_usage' AS source, uuid AS row_id, email FROM model_usage WHERE apiinitiated
    UNION ALL SELECT 'payment_data', unique_id, email FROM payment_data WHERE total_amount > 0
) checked
WHERE email IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM signed_up_data WHERE customer = email AND signedup_at IS NOT NULL)
