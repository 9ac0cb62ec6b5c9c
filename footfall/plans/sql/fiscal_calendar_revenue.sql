WITH days AS (
    SELECT unnest(range(DATE '2015-01-01', DATE '2026-03-01', INTERVAL 1 DAY))::DATE AS date_day
), year_ends AS (
    SELECT (year(date_day) - 1)::INTEGER AS number,
           arg_min(date_day, abs(date_day - make_date(year(date_day), 1, 31))) AS last
    FROM days WHERE dayname(date_day) = 'Saturday' GROUP BY ALL
), years AS (
    SELECT number AS fiscal_year_number,
           lag(last) OVER (ORDER BY number) + 1 AS fiscal_year_start_date,
           last AS fiscal_year_end_date
    FROM year_ends
), weeks AS (
    SELECT *, date_day - dayofweek(date_day)::INTEGER AS week_start_date,
           week_start_date + 6 AS week_end_date,
           ((date_day - fiscal_year_start_date) // 7 + 1)::INTEGER AS fiscal_week_of_year
    FROM days JOIN years ON date_day BETWEEN fiscal_year_start_date AND fiscal_year_end_date
), periods AS (
    SELECT unnest(range(1, 13))::INTEGER AS period,
           unnest([1, 5, 10, 14, 18, 23, 27, 31, 36, 40, 44, 49]) AS first_week
), daily AS (
    SELECT created_at::DATE AS paid_on, sum(total_amount) AS total FROM payment_ledger GROUP BY ALL
)
SELECT weeks.*, fiscal_week_of_year - first_week + 1 AS fiscal_week_of_period,
       period AS fiscal_period_number, (period + 2) // 3 AS fiscal_quarter_number,
       (period - 1) % 3 + 1 AS fiscal_period_of_quarter,
       coalesce(total, 0)::DECIMAL(38, 4) AS revenue,
       sum(coalesce(total, 0)) OVER (PARTITION BY fiscal_year_number, period ORDER BY date_day)
           AS period_to_date_revenue
FROM weeks
ASOF JOIN periods ON fiscal_week_of_year >= first_week
LEFT JOIN daily ON paid_on = date_day
