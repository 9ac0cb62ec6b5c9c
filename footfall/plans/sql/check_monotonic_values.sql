SELECT 'booking_times_rise' AS check_name, entry_id AS row_id,
       lag(entry_id) OVER ledger AS previous_row_id
FROM payment_ledger WHERE booked_at IS NOT NULL
WINDOW ledger AS (ORDER BY entry_id)
QUALIFY booked_at <= lag(booked_at) OVER ledger
UNION ALL
SELECT 'discounts_fall', period_id, lag(period_id) OVER discounted
FROM subscriptions WHERE discount IS NOT NULL
WINDOW discounted AS (PARTITION BY customer ORDER BY started_on NULLS FIRST, period_id)
QUALIFY discount > lag(discount) OVER discounted
UNION ALL
SELECT 'periods_step_up', period_id, lag(period_id) OVER numbered
FROM subscriptions WHERE period_no IS NOT NULL
WINDOW numbered AS (PARTITION BY customer ORDER BY started_on NULLS FIRST, period_id)
QUALIFY period_no <> lag(period_no) OVER numbered + 1
