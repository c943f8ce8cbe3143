-- Per-pixel mean over distinct valid planes having the file's first extent.
WITH ext AS (SELECT path, arg_min(n_x, (page, c)) AS fx, arg_min(n_y, (page, c)) AS fy FROM frame_pages GROUP BY path),
p AS (
  SELECT DISTINCT ON (path, page, c) f.* FROM frame_pages f JOIN ext USING (path)
  WHERE pixels IS NOT NULL AND len(pixels) = n_x * n_y AND n_x = fx AND n_y = fy
), m AS (
  SELECT path, c, n_x, n_y, i, avg(v) AS m, count(*) AS n
  FROM (SELECT *, unnest(pixels) AS v, unnest(range(len(pixels))) AS i FROM p) GROUP BY ALL
)
SELECT path, c, n_x, n_y, CAST(max(n) AS INTEGER) AS n_planes, list(m ORDER BY i) AS means FROM m GROUP BY path, c, n_x, n_y
