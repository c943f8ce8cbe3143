-- Distinct valid planes cropped to the latest request's region.
WITH lr AS (
  SELECT DISTINCT ON (path) * FROM (SELECT *, regexp_replace(input_path, '^\s+|\s+$', '', 'g') AS path FROM run_requests)
  ORDER BY path, submitted_at DESC, request_id DESC
),
p AS (SELECT DISTINCT ON (path, page, c) * FROM frame_pages WHERE pixels IS NOT NULL AND len(pixels) = n_x * n_y),
g AS (
  SELECT p.*,
    CASE WHEN x_start IS NULL THEN 0 WHEN x_start < 0 THEN greatest(x_start + p.n_x, 0) ELSE least(x_start, p.n_x) END AS x0,
    CASE WHEN x_end IS NULL THEN p.n_x WHEN x_end < 0 THEN greatest(x_end + p.n_x, 0) ELSE least(x_end, p.n_x) END AS x1,
    CASE WHEN y_start IS NULL THEN 0 WHEN y_start < 0 THEN greatest(y_start + p.n_y, 0) ELSE least(y_start, p.n_y) END AS y0,
    CASE WHEN y_end IS NULL THEN p.n_y WHEN y_end < 0 THEN greatest(y_end + p.n_y, 0) ELSE least(y_end, p.n_y) END AS y1
  FROM p JOIN lr USING (path)
), v AS (
  SELECT path, page, c, x0, x1, y0, y1, i // n_y AS x, i % n_y AS y, val
  FROM (SELECT *, unnest(pixels) AS val, unnest(range(len(pixels))) AS i FROM g WHERE x1 > x0 AND y1 > y0)
)
SELECT path, page, c, CAST(any_value(x1 - x0) AS INTEGER) AS n_x, CAST(any_value(y1 - y0) AS INTEGER) AS n_y,
       list(val ORDER BY x, y) AS pixels
FROM v WHERE x >= x0 AND x < x1 AND y >= y0 AND y < y1
GROUP BY path, page, c
