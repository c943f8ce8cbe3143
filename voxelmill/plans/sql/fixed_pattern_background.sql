-- Blank-folder background per request, folded, rounded and binned with its bin size.
WITH rq AS (SELECT request_id, binsize, regexp_replace(blank_dir, '/+$', '') AS source FROM run_requests
            WHERE blank_dir IS NOT NULL AND n_z >= 1 AND binsize >= 1),
fr AS (SELECT path, arg_min(n_x, (page, c)) AS fx, arg_min(n_y, (page, c)) AS fy FROM frame_pages GROUP BY path),
bf AS (SELECT path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS source, fx, fy FROM fr
       WHERE regexp_extract(path, '^(.*)/[^/]*$', 1) IN (SELECT source FROM rq)),
firsts AS (SELECT source, arg_min(fx, path) AS fnx, arg_min(fy, path) AS fny FROM bf GROUP BY source),
usable AS (SELECT bf.* FROM bf JOIN firsts USING (source) WHERE fx = fnx AND fy = fny),
pl AS (
  SELECT DISTINCT ON (f.path, page, c) f.path, u.source, c, pixels FROM frame_pages f JOIN usable u USING (path)
  WHERE pixels IS NOT NULL AND len(pixels) = n_x * n_y AND page < 2000
),
fm AS (SELECT source, path, c, i, avg(v) AS m FROM (SELECT *, unnest(pixels) AS v, unnest(range(len(pixels))) AS i FROM pl) GROUP BY ALL),
r AS (
  SELECT source, c, i, round_even(list_reduce(list(m ORDER BY path), lambda a, b: (a + b) / 2), 0) AS v
  FROM fm GROUP BY source, c, i
),
xy AS (SELECT r.*, f.fnx, f.fny, i // f.fny AS x, i % f.fny AS y FROM r JOIN firsts f USING (source)),
b AS (
  SELECT rq.request_id, xy.c, xy.fnx // rq.binsize AS bx, xy.fny // rq.binsize AS bj, x // rq.binsize AS bi, y // rq.binsize AS bjj, sum(v) AS s
  FROM xy JOIN rq USING (source)
  WHERE x < (xy.fnx // rq.binsize) * rq.binsize AND y < (xy.fny // rq.binsize) * rq.binsize
  GROUP BY ALL
)
SELECT request_id, c, CAST(any_value(bx) AS INTEGER) AS n_x, CAST(any_value(bj) AS INTEGER) AS n_y,
       list(CAST(s AS INTEGER) ORDER BY bi, bjj) AS pixels
FROM b GROUP BY request_id, c
