-- Share of values at the sensor ceiling per file and channel.
WITH p AS (
  SELECT DISTINCT ON (path, page, c) * FROM frame_pages WHERE pixels IS NOT NULL AND len(pixels) = n_x * n_y
), fm AS (SELECT path, max(list_max(pixels)) AS m FROM p GROUP BY path)
SELECT path, c, CAST(CASE WHEN fm.m <= 4095 THEN 4095 ELSE 65535 END AS INTEGER) AS ceiling,
       CAST(sum(len(pixels)) AS BIGINT) AS n_values,
       CAST(sum(len(list_filter(pixels, lambda v: v = CASE WHEN fm.m <= 4095 THEN 4095 ELSE 65535 END))) AS BIGINT) AS n_saturated,
       sum(len(list_filter(pixels, lambda v: v = CASE WHEN fm.m <= 4095 THEN 4095 ELSE 65535 END))) / sum(len(pixels)) AS share
FROM p JOIN fm USING (path) GROUP BY path, c, fm.m
