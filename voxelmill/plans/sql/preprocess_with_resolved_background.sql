-- Corrected volumes per (request, t, c) minus the background chosen for each
-- channel, computed voxel by voxel.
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
rq AS (
  SELECT r.*, f.path, regexp_replace(regexp_extract(f.path, '([^/]*)$', 1), '\.[^.]*$', '') AS recording,
         f.fx // r.binsize AS bin_n_x, f.fy // r.binsize AS bin_n_y, f.chans
  FROM (SELECT *, regexp_replace(input_path, '^\s+|\s+$', '', 'g') AS p FROM run_requests WHERE n_z >= 1 AND binsize >= 1) r
  JOIN (SELECT path, arg_min(n_x, (page, c)) AS fx, arg_min(n_y, (page, c)) AS fy, list_sort(list(DISTINCT c)) AS chans
        FROM frame_pages GROUP BY path) f ON f.path = r.p
),
sb AS (
  SELECT DISTINCT ON (source, c, binsize) * FROM stored_backgrounds ORDER BY source, c, binsize, written_at DESC, params DESC
),
fr AS (SELECT path, arg_min(n_x, (page, c)) AS fx, arg_min(n_y, (page, c)) AS fy FROM frame_pages GROUP BY path),
bf AS (SELECT path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS source, fx, fy FROM fr),
firsts AS (SELECT source, arg_min(fx, path) AS first_n_x, arg_min(fy, path) AS first_n_y FROM bf GROUP BY source),
usable AS (SELECT bf.* FROM bf JOIN firsts USING (source) WHERE fx = first_n_x AND fy = first_n_y AND source LIKE '%/blank'),
cal AS (
  SELECT DISTINCT u.source, f.c FROM frame_pages f JOIN usable u USING (path)
  WHERE f.pixels IS NOT NULL AND len(f.pixels) = f.n_x * f.n_y AND f.page < 2000
),
rc AS (
  SELECT rq.*, unnest(chans) AS c, regexp_replace(blank_dir, '/+$', '') AS folder FROM rq
),
pl AS (
  SELECT DISTINCT ON (f.path, page, c) f.path, u.source, c, pixels FROM frame_pages f JOIN usable u USING (path)
  WHERE pixels IS NOT NULL AND len(pixels) = n_x * n_y AND page < 2000
),
fm AS (
  SELECT source, path, c, i, avg(v) AS m FROM (SELECT *, unnest(pixels) AS v, unnest(range(len(pixels))) AS i FROM pl) GROUP BY ALL
),
blank AS (
  SELECT source, c, i, first_n_x, first_n_y,
         CAST(round_even(list_reduce(list(m ORDER BY path), lambda a, b: (a + b) / 2), 0) AS BIGINT) AS v
  FROM fm JOIN firsts USING (source) GROUP BY ALL
),
chosen AS (
  SELECT rc.request_id, rc.c,
         CASE WHEN cal.source IS NOT NULL THEN 'blank'
              WHEN sb.source IS NOT NULL AND regexp_matches(sb.params, 'percentile=' || rc.bg_percentile || '(;|$)')
                   AND sb.n_x = rc.bin_n_x AND sb.n_y = rc.bin_n_y THEN 'stored'
              ELSE 'estimate' END AS choice,
         CASE WHEN cal.source IS NOT NULL THEN rc.folder ELSE rc.recording END AS source
  FROM rc
  LEFT JOIN cal ON cal.source = rc.folder AND cal.c = rc.c
  LEFT JOIN sb ON sb.source = rc.recording AND sb.c = rc.c AND sb.binsize = rc.binsize
  WHERE rc.channels IS NULL OR list_contains(rc.channels, rc.c + 1)
),
extent AS (SELECT DISTINCT request_id, c, b, x0, y0, nbx, nby, n_x, n_y FROM geo WHERE nbx > 0 AND nby > 0),
background AS (
  SELECT request_id, c, (i // n_y - x0) // b AS i, (i % n_y - y0) // b AS j, sum(v) AS bg
  FROM chosen JOIN extent e USING (request_id, c) JOIN blank k USING (source, c)
  WHERE choice = 'blank' AND k.first_n_x = e.n_x AND k.first_n_y = e.n_y
    AND i // n_y >= x0 AND i // n_y < x0 + nbx * b AND i % n_y >= y0 AND i % n_y < y0 + nby * b
  GROUP BY ALL
  UNION ALL
  SELECT request_id, c, place // s_n_y - x0 // b, place % s_n_y - y0 // b, v
  FROM (
    SELECT request_id, e.c, e.b, x0, y0, s.n_y AS s_n_y, unnest(s.pixels) AS v, unnest(range(len(s.pixels))) AS place
    FROM chosen JOIN extent e USING (request_id, c)
    JOIN (SELECT DISTINCT ON (source, c, binsize) * FROM stored_backgrounds
          ORDER BY source, c, binsize, written_at DESC, params DESC, pixels DESC) s
      ON s.source = chosen.source AND s.c = e.c AND s.binsize = e.b
    WHERE choice = 'stored' AND len(s.pixels) = s.n_x * s.n_y
  )
  UNION ALL
  SELECT request_id, c, unnest(range(nbx * nby)) // nby, unnest(range(nbx * nby)) % nby, level * b * b
  FROM chosen JOIN extent USING (request_id, c) JOIN levels USING (request_id, c)
  WHERE choice = 'estimate'
),
corrected AS (
  SELECT bn.*, CAST(least(greatest(s - bg, 0), CAST(2 AS BIGINT) ** bitdepth) AS INTEGER) AS v
  FROM binned bn JOIN background USING (request_id, c, i, j)
),
complete AS (
  SELECT request_id, t, c FROM corrected
  GROUP BY request_id, t, c, n_zk
  HAVING count(DISTINCT z) = n_zk AND count(DISTINCT (nbx, nby)) = 1
)
SELECT request_id,
       regexp_replace(regexp_extract(path, '([^/]*)$', 1), '\.[^.]*$', '') AS recording,
       CAST(t AS INTEGER) AS t, CAST(c AS INTEGER) AS c,
       CAST(any_value(nbx) AS INTEGER) AS n_x, CAST(any_value(nby) AS INTEGER) AS n_y,
       CAST(any_value(n_zk) AS INTEGER) AS n_z,
       list(v ORDER BY z, i, j) AS pixels, any_value(choice) AS choice
FROM corrected JOIN complete USING (request_id, t, c) JOIN chosen USING (request_id, c)
GROUP BY request_id, path, t, c
