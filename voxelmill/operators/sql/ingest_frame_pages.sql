-- Distinct valid planes with their recording id.
SELECT DISTINCT ON (path, page, c) path,
       regexp_replace(regexp_extract(path, '([^/]*)$', 1), '\.[^.]*$', '') AS recording,
       page, c, n_x, n_y, pixels, acquired_at
FROM frame_pages
WHERE pixels IS NOT NULL AND len(pixels) = n_x * n_y
