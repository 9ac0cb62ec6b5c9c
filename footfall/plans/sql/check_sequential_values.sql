SELECT 'ledger_entries' AS check_name, NULL::VARCHAR AS customer, entry_id::VARCHAR AS value,
       (lag(entry_id) OVER sorted)::VARCHAR AS previous_value
FROM payment_ledger
WINDOW sorted AS (ORDER BY entry_id)
QUALIFY entry_id <> lag(entry_id) OVER sorted + 1
UNION ALL
SELECT 'period_numbers', customer, period_no::VARCHAR, (lag(period_no) OVER by_number)::VARCHAR
FROM subscriptions WHERE period_no IS NOT NULL
WINDOW by_number AS (PARTITION BY customer ORDER BY period_no)
QUALIFY period_no <> lag(period_no) OVER by_number + 1
UNION ALL
SELECT 'weekly_starts', customer, started_on::VARCHAR, (lag(started_on) OVER by_date)::VARCHAR
FROM subscriptions WHERE started_on IS NOT NULL AND billing_cycle = 'weekly'
WINDOW by_date AS (PARTITION BY customer ORDER BY started_on)
QUALIFY started_on <> lag(started_on) OVER by_date + 7
