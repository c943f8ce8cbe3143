-- Background choice per request and channel.
WITH rq AS (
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
)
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
