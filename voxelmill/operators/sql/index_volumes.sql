-- (t, z) of every distinct plane key under its file's latest request; partial last volume dropped.
WITH lr AS (
  SELECT DISTINCT ON (path) * FROM (SELECT *, regexp_replace(input_path, '^\s+|\s+$', '', 'g') AS path FROM run_requests)
  ORDER BY path, submitted_at DESC, request_id DESC
),
np AS (SELECT path, max(page) + 1 AS n_pages FROM frame_pages GROUP BY path),
k AS (SELECT DISTINCT path, page, c FROM frame_pages)
SELECT k.path, k.page, k.c, CAST(k.page // lr.n_z AS INTEGER) AS t, CAST(k.page % lr.n_z AS INTEGER) AS z
FROM k JOIN lr USING (path) JOIN np USING (path)
WHERE k.page < (np.n_pages // lr.n_z) * lr.n_z
