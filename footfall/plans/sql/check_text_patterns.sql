WITH paths AS (
    SELECT path, count(*) AS row_count FROM event_data WHERE path IS NOT NULL GROUP BY path
)
SELECT 'regex_match' AS check_name, * FROM paths WHERE NOT regexp_matches(path, '^/')
UNION ALL SELECT 'regex_forbidden', * FROM paths WHERE regexp_matches(path, '[aA][dD][mM][iI][nN]')
UNION ALL SELECT 'regex_all', * FROM paths
          WHERE NOT (regexp_matches(path, '^/') AND regexp_matches(path, '[a-z]'))
UNION ALL SELECT 'regex_none', * FROM paths WHERE regexp_matches(path, '//|[0-9a-f]{10}')
UNION ALL SELECT 'like_match', * FROM paths WHERE path NOT LIKE '/_%'
UNION ALL SELECT 'like_forbidden', * FROM paths WHERE path LIKE '%.php'
UNION ALL SELECT 'like_any', * FROM paths
          WHERE NOT (path = '/' OR regexp_matches(path, '^/(chat|docs|blog/|forum/|gallery/)'))
UNION ALL SELECT 'like_none', * FROM paths WHERE path LIKE '% %' OR path LIKE '/share/%'
