SELECT 'charge_adds_up' AS check_name, period_id FROM subscriptions
WHERE charged <> list_price - coalesce(discount, 0) + coalesce(tax, 0)
UNION ALL SELECT 'end_after_start', period_id FROM subscriptions WHERE ended_on <= started_on
UNION ALL SELECT 'price_covers_discount', period_id FROM subscriptions WHERE list_price < discount
UNION ALL SELECT 'plain_price', period_id FROM subscriptions
          WHERE discount IS NULL AND tax IS NULL AND charged <> list_price
UNION ALL SELECT 'plan_cycle_pair', period_id FROM subscriptions
          WHERE plan_name || '/' || billing_cycle NOT IN (
              'solo/monthly', 'solo/weekly', 'team/monthly', 'team/weekly', 'firm/monthly'
          )
UNION ALL SELECT 'amounts_differ', period_id FROM subscriptions
          WHERE list_price + discount + tax IS NOT NULL
            AND (list_price = discount OR list_price = tax OR discount = tax)
