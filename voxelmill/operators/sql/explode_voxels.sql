-- One row per pixel of every distinct valid plane.
WITH p AS (
  SELECT DISTINCT ON (path, page, c) * FROM frame_pages WHERE pixels IS NOT NULL AND len(pixels) = n_x * n_y
)
SELECT path, regexp_replace(regexp_extract(path, '([^/]*)$', 1), '\.[^.]*$', '') AS recording, page, c,
       CAST(i // n_y AS INTEGER) AS x, CAST(i % n_y AS INTEGER) AS y, v
FROM (SELECT *, unnest(pixels) AS v, unnest(range(len(pixels))) AS i FROM p)
