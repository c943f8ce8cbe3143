-- Every distinct valid plane clamped to [0, 4096].
SELECT DISTINCT ON (path, page, c) path, page, c, list_transform(pixels, lambda v: least(greatest(v, 0), 4096)) AS pixels
FROM frame_pages WHERE pixels IS NOT NULL AND len(pixels) = n_x * n_y
