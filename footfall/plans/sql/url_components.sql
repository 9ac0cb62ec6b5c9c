WITH urls AS (
    SELECT page_url, count(*) AS hit_count,
           replace(replace(replace(page_url, 'android-app://', ''), 'http://', ''), 'https://', '')
               AS for_host,
           replace(replace(page_url, 'http://', ''), 'https://', '') AS for_path
    FROM web_events WHERE page_url IS NOT NULL GROUP BY page_url
)
SELECT page_url, hit_count, regexp_extract(for_host, '^[^/?]*') AS url_host,
       CASE WHEN contains(for_path, '/')
            THEN split_part(substr(for_path, instr(for_path, '/') + 1), '?', 1)
            WHEN contains(for_path, '?') THEN ''
            ELSE for_path END AS url_path,
       nullif(split_part(split_part(page_url, 'utm_source=', 2), '&', 1), '') AS utm_source,
       nullif(split_part(split_part(page_url, 'utm_medium=', 2), '&', 1), '') AS utm_medium,
       nullif(split_part(split_part(page_url, 'utm_campaign=', 2), '&', 1), '') AS utm_campaign
FROM urls
