-- Depth slices inside the latest request's slice range, renumbered.
WITH lr AS (
  SELECT DISTINCT ON (path) * FROM (SELECT *, regexp_replace(input_path, '^\s+|\s+$', '', 'g') AS path FROM run_requests)
  ORDER BY path, submitted_at DESC, request_id DESC
),
np AS (SELECT path, max(page) + 1 AS n_pages FROM frame_pages GROUP BY path),
k AS (SELECT DISTINCT path, page, c FROM frame_pages),
r AS (
  SELECT lr.path, lr.n_z, np.n_pages,
         CASE WHEN z_start IS NULL THEN 0 WHEN z_start < 0 THEN greatest(z_start + n_z, 0) ELSE least(z_start, n_z) END AS zs,
         CASE WHEN z_end IS NULL THEN n_z WHEN z_end < 0 THEN greatest(z_end + n_z, 0) ELSE least(z_end, n_z) END AS ze
  FROM lr JOIN np USING (path)
)
SELECT k.path, k.page, k.c, CAST(k.page // r.n_z AS INTEGER) AS t, CAST(k.page % r.n_z - r.zs AS INTEGER) AS new_z
FROM k JOIN r USING (path)
WHERE k.page < (r.n_pages // r.n_z) * r.n_z AND k.page % r.n_z >= r.zs AND k.page % r.n_z < r.ze
