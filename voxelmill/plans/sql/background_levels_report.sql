-- Percentile and level per request and channel.
WITH rq AS (SELECT *, regexp_replace(input_path, '^\s+|\s+$', '', 'g') AS path FROM run_requests WHERE n_z >= 1 AND binsize >= 1),
p4 AS (
  SELECT DISTINCT ON (path, page, c) * FROM frame_pages
  WHERE pixels IS NOT NULL AND len(pixels) = n_x * n_y AND page < 400
),
m4 AS (
  SELECT path, c, list_sort(list(m)) AS s FROM (
    SELECT path, c, i, avg(v) AS m FROM (SELECT *, unnest(pixels) AS v, unnest(range(len(pixels))) AS i FROM p4) GROUP BY ALL
  ) GROUP BY path, c
),
qv AS (
  SELECT request_id, path, binsize, c, s[CAST(floor(h) AS BIGINT) + 1] + (h - floor(h)) * (s[CAST(ceil(h) AS BIGINT) + 1] - s[CAST(floor(h) AS BIGINT) + 1]) AS q
  FROM (SELECT rq.request_id, rq.path, rq.binsize, m4.c, m4.s, (len(m4.s) - 1) * rq.bg_percentile / 100.0 AS h FROM rq JOIN m4 USING (path))
),
ext AS (SELECT path, arg_min(n_x, (page, c)) AS fx, arg_min(n_y, (page, c)) AS fy FROM frame_pages GROUP BY path)
SELECT request_id, c, q, CAST(floor(round_even(q, 0) / 100) * 100 AS INTEGER) AS level,
       CAST(floor(round_even(q, 0) / 100) * 100 * binsize * binsize AS INTEGER) AS binned_level,
       floor(round_even(q, 0) / 100) * 100 = 0 AS zero
FROM qv
