-- Latest stored backgrounds of recordings that no request of the file could reuse.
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
SELECT sb.source, sb.c, sb.binsize, sb.params FROM sb
WHERE sb.source IN (SELECT regexp_replace(regexp_extract(path, '([^/]*)$', 1), '\.[^.]*$', '') FROM frame_pages)
  AND NOT EXISTS (
    SELECT 1 FROM rq WHERE rq.recording = sb.source AND rq.binsize = sb.binsize
      AND regexp_matches(sb.params, 'percentile=' || rq.bg_percentile || '(;|$)')
      AND rq.bin_n_x = sb.n_x AND rq.bin_n_y = sb.n_y)
