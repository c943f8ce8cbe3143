-- Fixed-pattern background of every blank folder.
WITH fr AS (SELECT path, arg_min(n_x, (page, c)) AS fx, arg_min(n_y, (page, c)) AS fy FROM frame_pages GROUP BY path),
bf AS (
  SELECT path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS source, fx, fy FROM fr
  WHERE regexp_extract(path, '([^/]*)/[^/]*$', 1) = 'blank'
),
firsts AS (SELECT source, arg_min(fx, path) AS first_n_x, arg_min(fy, path) AS first_n_y FROM bf GROUP BY source),
usable AS (SELECT bf.* FROM bf JOIN firsts USING (source) WHERE fx = first_n_x AND fy = first_n_y),
pl AS (
  SELECT DISTINCT ON (f.path, page, c) f.path, u.source, c, pixels FROM frame_pages f JOIN usable u USING (path)
  WHERE pixels IS NOT NULL AND len(pixels) = n_x * n_y AND page < 2000
),
fm AS (
  SELECT source, path, c, i, avg(v) AS m FROM (SELECT *, unnest(pixels) AS v, unnest(range(len(pixels))) AS i FROM pl) GROUP BY ALL
),
per AS (SELECT source, c, i, list(m ORDER BY path) AS ms FROM fm GROUP BY ALL)
SELECT source, c, first_n_x AS n_x, first_n_y AS n_y, CAST(max(len(ms)) AS INTEGER) AS n_files,
       list(CAST(round_even(list_reduce(ms, lambda a, b: (a + b) / 2), 0) AS INTEGER) ORDER BY i) AS pixels
FROM per JOIN firsts USING (source) GROUP BY source, c, first_n_x, first_n_y
