-- Flat 3 x 3-binned background of every raw recording.
WITH p4 AS (
  SELECT DISTINCT ON (path, page, c) * FROM frame_pages
  WHERE pixels IS NOT NULL AND len(pixels) = n_x * n_y AND page < 400
),
m4 AS (
  SELECT path, c, i, avg(v) AS m FROM (SELECT *, unnest(pixels) AS v, unnest(range(len(pixels))) AS i FROM p4) GROUP BY ALL
),
ext AS (SELECT path, arg_min(n_x, (page, c)) AS fx, arg_min(n_y, (page, c)) AS fy FROM frame_pages GROUP BY path),
lv AS (SELECT path, c, CAST(floor(round_even(quantile_cont(m, 0.2), 0) / 100) * 100 AS INTEGER) AS level FROM m4 GROUP BY path, c)
SELECT regexp_replace(regexp_extract(path, '([^/]*)$', 1), '\.[^.]*$', '') AS source, c, 3 AS binsize,
       CAST(fx // 3 AS INTEGER) AS n_x, CAST(fy // 3 AS INTEGER) AS n_y, level,
       list_transform(range((fx // 3) * (fy // 3)), lambda k: level * 9) AS pixels
FROM lv JOIN ext USING (path)
WHERE regexp_extract(path, '([^/]*)/[^/]*$', 1) <> 'blank'
