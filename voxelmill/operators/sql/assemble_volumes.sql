-- Raw planes stacked by depth into one volume per (path, t, c).
WITH lr AS (
  SELECT DISTINCT ON (path) * FROM (SELECT *, regexp_replace(input_path, '^\s+|\s+$', '', 'g') AS path FROM run_requests)
  ORDER BY path, submitted_at DESC, request_id DESC
),
f AS (SELECT path, max(page) + 1 AS n_pages FROM frame_pages GROUP BY path),
p AS (
  SELECT DISTINCT ON (path, page, c) fp.*, lr.n_z, fp.page // lr.n_z AS t, fp.page % lr.n_z AS z
  FROM frame_pages fp JOIN lr USING (path) JOIN f USING (path)
  WHERE pixels IS NOT NULL AND len(pixels) = fp.n_x * fp.n_y AND page // lr.n_z < f.n_pages // lr.n_z
), ok AS (
  SELECT path, t, c FROM p GROUP BY path, t, c, n_z HAVING count(*) = n_z AND count(DISTINCT (n_x, n_y)) = 1
)
SELECT path, CAST(t AS INTEGER) AS t, c, [any_value(n_y), any_value(n_x), any_value(n_z)] AS sizes,
       [[0.54, 0.0, 0.0], [0.0, 0.54, 0.0], [0.0, 0.0, 0.54]] AS spacing,
       flatten(list(pixels ORDER BY z)) AS pixels
FROM p JOIN ok USING (path, t, c) GROUP BY path, t, c
