-- Maximum over depth of every raw volume, planes of the file's first extent.
WITH lr AS (
  SELECT DISTINCT ON (path) * FROM (SELECT *, regexp_replace(input_path, '^\s+|\s+$', '', 'g') AS path FROM run_requests)
  ORDER BY path, submitted_at DESC, request_id DESC
),
f AS (SELECT path, max(page) + 1 AS n_pages, arg_min(n_x, (page, c)) AS fx, arg_min(n_y, (page, c)) AS fy FROM frame_pages GROUP BY path),
p AS (
  SELECT DISTINCT ON (path, page, c) fp.*, lr.n_z FROM frame_pages fp JOIN lr USING (path) JOIN f USING (path)
  WHERE pixels IS NOT NULL AND len(pixels) = fp.n_x * fp.n_y AND fp.n_x = f.fx AND fp.n_y = f.fy
    AND page // lr.n_z < f.n_pages // lr.n_z
), v AS (
  SELECT path, page // n_z AS t, c, n_x, n_y, i, max(val) AS m, count(*) AS n
  FROM (SELECT *, unnest(pixels) AS val, unnest(range(len(pixels))) AS i FROM p) GROUP BY ALL
)
SELECT path, CAST(t AS INTEGER) AS t, c, n_x, n_y, CAST(max(n) AS INTEGER) AS n_planes, list(m ORDER BY i) AS pixels
FROM v GROUP BY path, t, c, n_x, n_y
