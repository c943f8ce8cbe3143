-- Exact 20th percentile of each (file, channel) mean image over the first 400 pages.
WITH p AS (
  SELECT DISTINCT ON (path, page, c) * FROM frame_pages
  WHERE pixels IS NOT NULL AND len(pixels) = n_x * n_y AND page < 400
), m AS (
  SELECT path, c, i, avg(v) AS m FROM (SELECT *, unnest(pixels) AS v, unnest(range(len(pixels))) AS i FROM p) GROUP BY ALL
)
SELECT path, c, quantile_cont(m, 0.2) AS q FROM m GROUP BY path, c
