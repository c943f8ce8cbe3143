-- Pages, channels, extent, largest value and bit depth per file.
WITH d AS (SELECT DISTINCT ON (path, page, c) * FROM frame_pages),
agg AS (
  SELECT path, CAST(max(page) + 1 AS INTEGER) AS n_pages, CAST(count(DISTINCT c) AS INTEGER) AS n_channels,
         arg_min(n_x, (page, c)) AS n_x, arg_min(n_y, (page, c)) AS n_y,
         max(CASE WHEN pixels IS NOT NULL AND len(pixels) = n_x * n_y THEN list_max(pixels) END) AS max_value
  FROM d GROUP BY path
)
SELECT *, CAST(CASE WHEN max_value IS NULL THEN NULL WHEN max_value <= 4095 THEN 12 ELSE 16 END AS INTEGER) AS bits
FROM agg
