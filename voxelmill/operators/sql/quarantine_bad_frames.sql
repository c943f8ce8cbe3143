-- Invalid rows per plane key with the reason.
SELECT DISTINCT path, page, c,
       CASE WHEN pixels IS NULL THEN 'null_pixels'
            WHEN len(pixels) <> n_x * n_y THEN 'wrong_length'
            ELSE 'negative_index' END AS reason,
       CAST(len(pixels) AS INTEGER) AS n_values, n_x * n_y AS expected
FROM frame_pages
WHERE pixels IS NULL OR len(pixels) <> n_x * n_y OR page < 0 OR c < 0
