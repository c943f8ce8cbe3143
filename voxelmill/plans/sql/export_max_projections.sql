-- Maximum over depth of every corrected volume.
WITH planes AS (
  SELECT DISTINCT ON (path, page, c) path, page, c, n_x, n_y, pixels
  FROM frame_pages
  WHERE pixels IS NOT NULL AND len(pixels) = n_x * n_y
),
files AS (
  SELECT path, max(page) + 1 AS n_pages FROM frame_pages GROUP BY path
),
req AS (
  SELECT q.*, f.n_pages, f.n_pages // q.n_z AS n_t,
         CASE WHEN z_start IS NULL THEN 0 WHEN z_start < 0 THEN greatest(z_start + n_z, 0) ELSE least(z_start, n_z) END AS zs,
         CASE WHEN z_end IS NULL THEN n_z WHEN z_end < 0 THEN greatest(z_end + n_z, 0) ELSE least(z_end, n_z) END AS ze
  FROM (SELECT *, regexp_replace(input_path, '^\s+|\s+$', '', 'g') AS path FROM run_requests) q
  JOIN files f USING (path)
  WHERE n_z >= 1 AND binsize >= 1
),
means AS (
  SELECT path, c, i, avg(v) AS m
  FROM (SELECT path, c, unnest(pixels) AS v, unnest(range(len(pixels))) AS i FROM planes WHERE page < 400)
  GROUP BY ALL
),
sorted AS (
  SELECT path, c, list_sort(list(m)) AS s FROM means GROUP BY ALL
),
levels AS (
  SELECT request_id, c,
         CAST(floor(round_even(s[CAST(floor(h) AS BIGINT) + 1] + (h - floor(h)) * (s[CAST(ceil(h) AS BIGINT) + 1] - s[CAST(floor(h) AS BIGINT) + 1]), 0) / 100) * 100 AS BIGINT) AS level
  FROM (SELECT r.request_id, s.c, s.s, (len(s.s) - 1) * r.bg_percentile / 100.0 AS h
        FROM req r JOIN sorted s USING (path))
),
kept AS (
  SELECT r.request_id, r.path, p.page, p.c, p.page // r.n_z AS t, p.page % r.n_z - r.zs AS z,
         p.n_x, p.n_y, p.pixels, r.binsize AS b, r.bitdepth, r.ze - r.zs AS n_zk,
         CASE WHEN x_start IS NULL THEN 0 WHEN x_start < 0 THEN greatest(x_start + p.n_x, 0) ELSE least(x_start, p.n_x) END AS x0,
         CASE WHEN x_end IS NULL THEN p.n_x WHEN x_end < 0 THEN greatest(x_end + p.n_x, 0) ELSE least(x_end, p.n_x) END AS x1,
         CASE WHEN y_start IS NULL THEN 0 WHEN y_start < 0 THEN greatest(y_start + p.n_y, 0) ELSE least(y_start, p.n_y) END AS y0,
         CASE WHEN y_end IS NULL THEN p.n_y WHEN y_end < 0 THEN greatest(y_end + p.n_y, 0) ELSE least(y_end, p.n_y) END AS y1
  FROM req r JOIN planes p USING (path)
  WHERE p.page // r.n_z >= r.t_start AND p.page // r.n_z < least(coalesce(r.t_end, r.n_t), r.n_t)
    AND p.page % r.n_z >= r.zs AND p.page % r.n_z < r.ze
    AND (r.channels IS NULL OR list_contains(r.channels, p.c + 1))
),
geo AS (
  SELECT *, greatest(x1 - x0, 0) // b AS nbx, greatest(y1 - y0, 0) // b AS nby FROM kept
),
vox AS (
  SELECT request_id, path, t, z, c, nbx, nby, b, bitdepth, n_zk, i // n_y AS x, i % n_y AS y, v, x0, y0
  FROM (SELECT *, unnest(pixels) AS v, unnest(range(len(pixels))) AS i FROM geo WHERE nbx > 0 AND nby > 0)
),
binned AS (
  SELECT request_id, path, t, z, c, nbx, nby, b, bitdepth, n_zk, (x - x0) // b AS i, (y - y0) // b AS j, sum(v) AS s
  FROM vox
  WHERE x >= x0 AND x < x0 + nbx * b AND y >= y0 AND y < y0 + nby * b
  GROUP BY ALL
),
corrected AS (
  SELECT bn.*, CAST(least(greatest(s - l.level * b * b, 0), CAST(2 AS BIGINT) ** bitdepth) AS INTEGER) AS v
  FROM binned bn JOIN levels l USING (request_id, c)
),
complete AS (
  SELECT request_id, t, c FROM corrected
  GROUP BY request_id, t, c, n_zk
  HAVING count(DISTINCT z) = n_zk AND count(DISTINCT (nbx, nby)) = 1
),
volumes AS (
SELECT request_id,
       regexp_replace(regexp_extract(path, '([^/]*)$', 1), '\.[^.]*$', '') AS recording,
       CAST(t AS INTEGER) AS t, CAST(c AS INTEGER) AS c,
       CAST(any_value(nbx) AS INTEGER) AS n_x, CAST(any_value(nby) AS INTEGER) AS n_y,
       CAST(any_value(n_zk) AS INTEGER) AS n_z,
       list(v ORDER BY z, i, j) AS pixels
FROM corrected JOIN complete USING (request_id, t, c)
GROUP BY request_id, path, t, c
)
SELECT request_id, t, c, n_x, n_y, list(m ORDER BY k) AS pixels FROM (
  SELECT request_id, t, c, n_x, n_y, k % (n_x * n_y) AS k, max(v) AS m
  FROM (SELECT *, unnest(pixels) AS v, unnest(range(len(pixels))) AS k FROM volumes) GROUP BY ALL
) GROUP BY request_id, t, c, n_x, n_y
