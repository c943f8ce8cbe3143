-- Requests whose binned extent differs from the stored background they would use.
WITH rq AS (
  SELECT r.*, f.path, regexp_replace(regexp_extract(f.path, '([^/]*)$', 1), '\.[^.]*$', '') AS recording,
         f.fx // r.binsize AS bin_n_x, f.fy // r.binsize AS bin_n_y, f.chans
  FROM (SELECT *, regexp_replace(input_path, '^\s+|\s+$', '', 'g') AS p FROM run_requests WHERE n_z >= 1 AND binsize >= 1) r
  JOIN (SELECT path, arg_min(n_x, (page, c)) AS fx, arg_min(n_y, (page, c)) AS fy, list_sort(list(DISTINCT c)) AS chans
        FROM frame_pages GROUP BY path) f ON f.path = r.p
),
sb AS (
  SELECT DISTINCT ON (source, c, binsize) * FROM stored_backgrounds ORDER BY source, c, binsize, written_at DESC, params DESC
)
SELECT rq.request_id, sb.c, CAST(bin_n_x AS INTEGER) AS frame_n_x, CAST(bin_n_y AS INTEGER) AS frame_n_y,
       sb.n_x AS bg_n_x, sb.n_y AS bg_n_y
FROM rq JOIN sb ON sb.source = rq.recording AND sb.binsize = rq.binsize
WHERE sb.n_x <> bin_n_x OR sb.n_y <> bin_n_y
