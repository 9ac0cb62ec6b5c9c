SELECT (row_number() OVER (ORDER BY count(*) DESC, path NULLS LAST))::INTEGER AS value_rank, path,
       count(*) AS row_count
FROM event_data
WHERE event = '$pageview'
GROUP BY path
QUALIFY value_rank <= 100
