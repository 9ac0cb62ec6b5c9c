SELECT DISTINCT page_url,
       length(regexp_extract(page_url, '^[^0-9]*[0-9]'))::INTEGER AS first_number_at,
       length(regexp_extract(page_url, '^[^0-9]*[0-9]+[^0-9]+[0-9]'))::INTEGER AS second_number_at,
       length(regexp_extract(page_url, '(?s)^.{8}[^/]*/'))::INTEGER AS slash_at,
       length(regexp_extract(page_url, '(?s)^(.*?[uU])[tT][mM]_[a-zA-Z]+=', 1))::INTEGER AS utm_at
FROM web_events
WHERE page_url IS NOT NULL
