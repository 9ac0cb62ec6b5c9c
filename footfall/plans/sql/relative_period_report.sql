WITH periods(period_name, start_date, end_date) AS (
    VALUES ('today', DATE '2025-03-31', DATE '2025-03-31'),
           ('yesterday', DATE '2025-03-30', DATE '2025-03-30'),
           ('tomorrow', DATE '2025-04-01', DATE '2025-04-01'),
           ('7_days_ago', DATE '2025-03-24', DATE '2025-03-24'),
           ('7_days_away', DATE '2025-04-07', DATE '2025-04-07'),
           ('last_week', DATE '2025-03-24', DATE '2025-03-30'),
           ('next_week', DATE '2025-04-07', DATE '2025-04-13'),
           ('4_weeks_ago', DATE '2025-03-03', DATE '2025-03-09'),
           ('4_weeks_away', DATE '2025-04-28', DATE '2025-05-04'),
           ('last_month', DATE '2025-02-01', DATE '2025-02-28'),
           ('next_month', DATE '2025-04-01', DATE '2025-04-30'),
           ('2_months_ago', DATE '2025-01-01', DATE '2025-01-31'),
           ('2_months_away', DATE '2025-05-01', DATE '2025-05-31')
)
SELECT periods.*, month(start_date)::INTEGER AS month_number,
       strftime(start_date, '%b') AS month_name,
       count(period_id) AS ending_count, coalesce(sum(charged), 0)::DECIMAL(38, 2) AS ending_charged
FROM periods
LEFT JOIN subscriptions ON ended_on BETWEEN start_date AND end_date
GROUP BY ALL
