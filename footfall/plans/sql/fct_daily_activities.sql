-- uses: numbered_log
SELECT ts::DATE AS activity_date, activity, count(*) AS activity_count,
       count(DISTINCT join_key) AS person_count,
       count(join_key) FILTER (activity_occurrence = 1) AS new_person_count,
       coalesce(sum(revenue_impact), 0)::DECIMAL(38, 2) AS revenue
FROM numbered_log
GROUP BY ALL
