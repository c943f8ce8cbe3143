-- Volumes whose pages all have a valid plane, and the time the last of them was acquired.
WITH lr AS (
  SELECT DISTINCT ON (path) * FROM (SELECT *, regexp_replace(input_path, '^\s+|\s+$', '', 'g') AS path FROM run_requests)
  ORDER BY path, submitted_at DESC, request_id DESC
), times AS (
  SELECT path, page, min(acquired_at) AS acq FROM frame_pages GROUP BY path, page
), pg AS (
  SELECT DISTINCT path, page, c, acq FROM frame_pages JOIN times USING (path, page)
  WHERE pixels IS NOT NULL AND len(pixels) = n_x * n_y
)
SELECT pg.path, CAST(page // lr.n_z AS INTEGER) AS t, pg.c,
       CASE WHEN count(acq) = count(*) THEN max(acq) END AS completed_at
FROM pg JOIN lr USING (path)
GROUP BY pg.path, page // lr.n_z, pg.c, lr.n_z
HAVING count(*) = lr.n_z
