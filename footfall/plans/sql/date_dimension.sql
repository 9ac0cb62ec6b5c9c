WITH span AS (
    SELECT date_trunc('year', min(ts)) AS first,
           date_trunc('year', max(ts)) + INTERVAL 1 YEAR AS stop
    FROM event_data
), days AS (
    SELECT d, (d - INTERVAL 1 YEAR)::DATE AS year_ago, d - 364 AS weeks_ago
    FROM (SELECT unnest(range(first, stop, INTERVAL 1 DAY))::DATE AS d FROM span)
)
SELECT d AS date_day, d - 1 AS prior_date_day, d + 1 AS next_date_day,
       year_ago AS prior_year_date_day, weeks_ago AS prior_year_over_year_date_day,
       dayofweek(d)::INTEGER + 1 AS day_of_week, isodow(d)::INTEGER AS day_of_week_iso,
       dayname(d) AS day_of_week_name, strftime(d, '%a') AS day_of_week_name_short,
       day(d)::INTEGER AS day_of_month, dayofyear(d)::INTEGER AS day_of_year,
       date_trunc('week', d + 1)::DATE - 1 AS week_start_date, week_start_date + 6 AS week_end_date,
       week_start_date - 364 AS prior_year_week_start_date,
       week_end_date - 364 AS prior_year_week_end_date,
       ceil(dayofyear(d) / 7)::INTEGER AS week_of_year,
       date_trunc('week', d)::DATE AS iso_week_start_date,
       iso_week_start_date + 6 AS iso_week_end_date,
       iso_week_start_date - 364 AS prior_year_iso_week_start_date,
       iso_week_end_date - 364 AS prior_year_iso_week_end_date,
       week(d)::INTEGER AS iso_week_of_year, strftime(d, '%G-W%V') AS iso_year_week,
       ceil(dayofyear(weeks_ago) / 7)::INTEGER AS prior_year_week_of_year,
       week(weeks_ago)::INTEGER AS prior_year_iso_week_of_year,
       month(d)::INTEGER AS month_of_year, monthname(d) AS month_name,
       strftime(d, '%b') AS month_name_short,
       date_trunc('month', d)::DATE AS month_start_date, last_day(d) AS month_end_date,
       date_trunc('month', year_ago)::DATE AS prior_year_month_start_date,
       last_day(year_ago) AS prior_year_month_end_date,
       quarter(d)::INTEGER AS quarter_of_year, date_trunc('quarter', d)::DATE AS quarter_start_date,
       last_day(quarter_start_date + INTERVAL 2 MONTH) AS quarter_end_date,
       year(d)::INTEGER AS year_number, make_date(year(d), 1, 1) AS year_start_date,
       make_date(year(d), 12, 31) AS year_end_date
FROM days
