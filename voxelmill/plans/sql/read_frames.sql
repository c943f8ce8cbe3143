-- Frames of each request's time range, repeats once, invalid planes kept.
WITH rq AS (SELECT *, regexp_replace(input_path, '^\s+|\s+$', '', 'g') AS path FROM run_requests WHERE n_z >= 1 AND binsize >= 1),
f AS (SELECT path, max(page) + 1 AS n_pages FROM frame_pages GROUP BY path),
d AS (SELECT DISTINCT ON (path, page, c) * FROM frame_pages)
SELECT rq.request_id, d.path, d.page, d.c, CAST(d.page // rq.n_z AS INTEGER) AS t, CAST(d.page % rq.n_z AS INTEGER) AS z,
       d.n_x, d.n_y, d.pixels
FROM rq JOIN f USING (path) JOIN d USING (path)
WHERE d.page >= greatest(rq.t_start, 0) * rq.n_z
  AND d.page < least(coalesce(rq.t_end, f.n_pages // rq.n_z), f.n_pages // rq.n_z) * rq.n_z
