-- int16 wrapping of every distinct valid plane and the count of wrapped values.
SELECT DISTINCT ON (path, page, c) path, page, c,
       list_transform(pixels, lambda v: CAST(((v + 32768) % 65536 + 65536) % 65536 - 32768 AS INTEGER)) AS pixels,
       CAST(len(list_filter(pixels, lambda v: v < -32768 OR v > 32767)) AS INTEGER) AS n_wrapped
FROM frame_pages WHERE pixels IS NOT NULL AND len(pixels) = n_x * n_y
