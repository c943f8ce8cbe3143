-- Change of each depth slice between successive volumes, as a share of the brightness.
WITH latest AS (
  SELECT DISTINCT ON (path) path, n_z
  FROM (SELECT *, regexp_replace(input_path, '^\s+|\s+$', '', 'g') AS path FROM run_requests)
  ORDER BY path, submitted_at DESC, request_id DESC
),
files AS (SELECT path, (max(page) + 1) // any_value(n_z) AS n_t FROM frame_pages JOIN latest USING (path) WHERE n_z >= 1 GROUP BY path),
planes AS (
  SELECT DISTINCT ON (path, page, c) path, c, page // n_z AS t, page % n_z AS z, n_x, n_y, pixels
  FROM frame_pages JOIN latest USING (path) JOIN files USING (path)
  WHERE pixels IS NOT NULL AND len(pixels) = n_x * n_y AND page // n_z < n_t
),
pairs AS (
  SELECT a.path, a.c, a.z, list_sum(list_transform(list_zip(a.pixels, b.pixels), lambda p: abs(p[2] - p[1]))) AS change,
         list_sum(a.pixels) + list_sum(b.pixels) AS total
  FROM planes a JOIN planes b ON a.path = b.path AND a.c = b.c AND a.z = b.z AND b.t = a.t + 1 AND a.n_x = b.n_x AND a.n_y = b.n_y
)
SELECT path, c, CAST(z AS INTEGER) AS z, CAST(count(change) AS INTEGER) AS n_pairs,
       CAST(sum(change) AS DOUBLE) / nullif(sum(total), 0) AS motion
FROM (SELECT DISTINCT path, c, z FROM planes) LEFT JOIN pairs USING (path, c, z)
GROUP BY path, c, z
