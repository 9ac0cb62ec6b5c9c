SELECT column_name, lower(value) AS lower_value, count(DISTINCT value) AS spelling_count,
       list(DISTINCT value ORDER BY value) AS spellings, count(*) AS row_count
FROM event_data UNPIVOT (value FOR column_name IN (event, path, hash_email))
GROUP BY column_name, lower(value)
HAVING count(DISTINCT value) > 1
