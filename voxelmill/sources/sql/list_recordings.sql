-- Recording files with id and kind.
SELECT path, regexp_replace(regexp_extract(path, '([^/]*)$', 1), '\.[^.]*$', '') AS recording,
       CASE WHEN regexp_extract(path, '([^/]*)/[^/]*$', 1) = 'blank' THEN 'blank' ELSE 'raw' END AS kind
FROM scope_files
WHERE lower(regexp_extract(path, '([^/]*)$', 1)) LIKE '%.nd2' AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '._')
