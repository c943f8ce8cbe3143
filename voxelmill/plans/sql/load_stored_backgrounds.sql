-- Current stored background per source, channel and bin size (complete planes only).
SELECT DISTINCT ON (source, c, binsize) source, c, binsize, n_x, n_y, pixels, params, written_at
FROM stored_backgrounds WHERE pixels IS NOT NULL AND len(pixels) = n_x * n_y
ORDER BY source, c, binsize, written_at DESC, params DESC
