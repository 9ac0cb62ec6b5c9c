WITH a AS (
    SELECT created_at::DATE AS date_day, count(*) AS count_a FROM payment_ledger GROUP BY ALL
), b AS (
    SELECT created_at::DATE AS date_day, count(*) AS count_b FROM payment_data GROUP BY ALL
)
SELECT *, count_a IS NULL OR count_b IS NULL AS one_sided, abs(count_a - count_b) AS diff_count,
       CASE WHEN count_a > count_b THEN count_a - count_b WHEN count_a = count_b THEN 1 ELSE 0 END
           AS row_count_delta,
       coalesce(count_a, 0) NOT BETWEEN 2 AND 400 AS out_of_bounds
FROM a FULL JOIN b USING (date_day)
WHERE date_day IS NOT NULL
