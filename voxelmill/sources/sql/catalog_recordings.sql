-- Recording files with kind, size and counts from their frames.
WITH rec AS (
  SELECT path, regexp_replace(regexp_extract(path, '([^/]*)$', 1), '\.[^.]*$', '') AS recording,
         CASE WHEN regexp_extract(path, '([^/]*)/[^/]*$', 1) = 'blank' THEN 'blank' ELSE 'raw' END AS kind, file_size
  FROM scope_files
  WHERE lower(regexp_extract(path, '([^/]*)$', 1)) LIKE '%.nd2' AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '._')
), f AS (
  SELECT path, CAST(max(page) + 1 AS INTEGER) AS n_pages, CAST(count(DISTINCT c) AS INTEGER) AS n_channels,
         arg_min(n_x, (page, c)) AS n_x, arg_min(n_y, (page, c)) AS n_y
  FROM frame_pages GROUP BY path
)
SELECT rec.path, recording, kind, file_size, n_pages, n_channels, n_x, n_y FROM rec LEFT JOIN f USING (path)
