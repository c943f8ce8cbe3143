-- Raw planes binned 3 x 3, minus the flat level times 9, clipped to [0, 4096].
WITH p4 AS (
  SELECT DISTINCT ON (path, page, c) * FROM frame_pages
  WHERE pixels IS NOT NULL AND len(pixels) = n_x * n_y AND page < 400
),
m4 AS (
  SELECT path, c, i, avg(v) AS m FROM (SELECT *, unnest(pixels) AS v, unnest(range(len(pixels))) AS i FROM p4) GROUP BY ALL
),
ext AS (SELECT path, arg_min(n_x, (page, c)) AS fx, arg_min(n_y, (page, c)) AS fy FROM frame_pages GROUP BY path),
lv AS (SELECT path, c, floor(round_even(quantile_cont(m, 0.2), 0) / 100) * 100 AS level FROM m4 GROUP BY path, c),
p AS (
  SELECT DISTINCT ON (path, page, c) * FROM frame_pages
  WHERE pixels IS NOT NULL AND len(pixels) = n_x * n_y AND regexp_extract(path, '([^/]*)/[^/]*$', 1) <> 'blank'
),
v AS (
  SELECT path, page, c, n_x // 3 AS bx, n_y // 3 AS bj, i // n_y AS x, i % n_y AS y, val
  FROM (SELECT *, unnest(pixels) AS val, unnest(range(len(pixels))) AS i FROM p)
),
b AS (SELECT path, page, c, bx, bj, x // 3 AS i, y // 3 AS j, sum(val) AS s FROM v WHERE x < bx * 3 AND y < bj * 3 GROUP BY ALL)
SELECT path, page, c, CAST(any_value(bx) AS INTEGER) AS n_x, CAST(any_value(bj) AS INTEGER) AS n_y,
       list(CAST(least(greatest(s - level * 9, 0), 4096) AS INTEGER) ORDER BY i, j) AS pixels
FROM b JOIN lv USING (path, c) GROUP BY path, page, c
