-- Binned planes minus their recording's latest stored 3 x 3 background (unclipped).
WITH p AS (
  SELECT DISTINCT ON (path, page, c) * FROM frame_pages WHERE pixels IS NOT NULL AND len(pixels) = n_x * n_y
), v AS (
  SELECT path, page, c, n_x // 3 AS bx, n_y // 3 AS bj, i // n_y AS x, i % n_y AS y, val
  FROM (SELECT *, unnest(pixels) AS val, unnest(range(len(pixels))) AS i FROM p)
), b AS (
  SELECT path, page, c, bx, bj, x // 3 AS i, y // 3 AS j, sum(val) AS s FROM v WHERE x < bx * 3 AND y < bj * 3 GROUP BY ALL
), planes AS (
  SELECT path, page, c, any_value(bx) AS n_x, any_value(bj) AS n_y, list(s ORDER BY i, j) AS px FROM b GROUP BY path, page, c
), bg AS (
  SELECT DISTINCT ON (source, c) source, c, n_x, n_y, pixels FROM stored_backgrounds WHERE binsize = 3
  ORDER BY source, c, written_at DESC, params DESC
)
SELECT pl.path, pl.page, pl.c, CAST(pl.n_x AS INTEGER) AS n_x, CAST(pl.n_y AS INTEGER) AS n_y,
       list_transform(range(len(pl.px)), lambda k: CAST(pl.px[k + 1] - bg.pixels[k + 1] AS INTEGER)) AS pixels
FROM planes pl JOIN bg ON bg.source = regexp_replace(regexp_extract(pl.path, '([^/]*)$', 1), '\.[^.]*$', '') AND bg.c = pl.c
WHERE bg.n_x = pl.n_x AND bg.n_y = pl.n_y AND len(bg.pixels) = len(pl.px)
