-- Level per (file, channel): percentile rounded half to even, floored to 100.
WITH p AS (
  SELECT DISTINCT ON (path, page, c) * FROM frame_pages
  WHERE pixels IS NOT NULL AND len(pixels) = n_x * n_y AND page < 400
), m AS (
  SELECT path, c, i, avg(v) AS m FROM (SELECT *, unnest(pixels) AS v, unnest(range(len(pixels))) AS i FROM p) GROUP BY ALL
)
SELECT path, c, CAST(floor(round_even(quantile_cont(m, 0.2), 0) / 100) * 100 AS INTEGER) AS level FROM m GROUP BY path, c
