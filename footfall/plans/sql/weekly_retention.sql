-- uses: signed_up_history
WITH cohorts AS (
    SELECT date_trunc('week', signed_up)::DATE AS cohort_week, count(DISTINCT person) AS cohort_size
    FROM signed_up_history GROUP BY ALL
), grid AS (
    SELECT cohort_week,
           unnest(generate_series(0, (DATE '2025-03-31' - cohort_week) // 7))::INTEGER
               AS weeks_since,
           cohort_size
    FROM cohorts
)
SELECT grid.*, count(DISTINCT person) AS active_count,
       count(DISTINCT person) / cohort_size AS retention
FROM grid
LEFT JOIN signed_up_history
       ON activity = 'started_session' AND ts > signed_up
      AND date_trunc('week', signed_up)::DATE = cohort_week
      AND date_trunc('week', ts)::DATE = cohort_week + 7 * weeks_since
GROUP BY cohort_week, weeks_since, cohort_size
