-- 3 x 3 block sums of every distinct valid plane.
WITH p AS (
  SELECT DISTINCT ON (path, page, c) * FROM frame_pages
  WHERE pixels IS NOT NULL AND len(pixels) = n_x * n_y AND n_x >= 3 AND n_y >= 3
), v AS (
  SELECT path, page, c, n_x // 3 AS bx, n_y // 3 AS bj, i // n_y AS x, i % n_y AS y, val
  FROM (SELECT *, unnest(pixels) AS val, unnest(range(len(pixels))) AS i FROM p)
), b AS (
  SELECT path, page, c, bx, bj, x // 3 AS i, y // 3 AS j, sum(val) AS s
  FROM v WHERE x < bx * 3 AND y < bj * 3 GROUP BY ALL
)
SELECT path, page, c, CAST(any_value(bx) AS INTEGER) AS n_x, CAST(any_value(bj) AS INTEGER) AS n_y,
       list(CAST(s AS INTEGER) ORDER BY i, j) AS pixels
FROM b GROUP BY path, page, c
