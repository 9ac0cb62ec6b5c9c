SELECT period_id, (coalesce(list_price, 0) + coalesce(tax, 0))::DECIMAL(38, 2) AS gross_amount,
       (gross_amount - coalesce(discount, 0) - coalesce(charged, 0))::DECIMAL(38, 2) AS open_amount,
       charged::DOUBLE / nullif(seats, 0) AS charge_per_seat,
       discount::DOUBLE / nullif(list_price::DOUBLE, 0) AS discount_rate
FROM subscriptions
