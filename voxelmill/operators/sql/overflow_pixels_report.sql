-- Files whose raw values or 3 x 3 block sums exceed the int16 range.
WITH p AS (
  SELECT DISTINCT ON (path, page, c) * FROM frame_pages WHERE pixels IS NOT NULL AND len(pixels) = n_x * n_y
), raw AS (
  SELECT path, max(list_max(pixels)) AS max_value, sum(len(list_filter(pixels, lambda v: v > 32767))) AS n_raw_over
  FROM p GROUP BY path
), v AS (
  SELECT path, page, c, n_x // 3 AS bx, n_y // 3 AS bj, i // n_y AS x, i % n_y AS y, val
  FROM (SELECT *, unnest(pixels) AS val, unnest(range(len(pixels))) AS i FROM p)
), b AS (
  SELECT path, page, c, x // 3, y // 3, sum(val) AS s FROM v WHERE x < bx * 3 AND y < bj * 3 GROUP BY ALL
), bo AS (SELECT path, count(*) FILTER (WHERE s > 32767) AS n_binned_over FROM b GROUP BY path)
SELECT path, max_value, CAST(n_raw_over AS BIGINT) AS n_raw_over, CAST(coalesce(n_binned_over, 0) AS BIGINT) AS n_binned_over
FROM raw LEFT JOIN bo USING (path)
WHERE n_raw_over > 0 OR coalesce(n_binned_over, 0) > 0
