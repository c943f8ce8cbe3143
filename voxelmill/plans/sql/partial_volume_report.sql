-- Whole volumes, leftover pages and incomplete volumes per request.
WITH rq AS (SELECT *, regexp_replace(input_path, '^\s+|\s+$', '', 'g') AS path FROM run_requests WHERE n_z >= 1),
f AS (SELECT path, max(page) + 1 AS n_pages, count(DISTINCT c) AS n_ch FROM frame_pages GROUP BY path),
v AS (SELECT DISTINCT path, page, c FROM frame_pages WHERE pixels IS NOT NULL AND len(pixels) = n_x * n_y),
done AS (
  SELECT request_id, count(*) AS n_ok FROM (
    SELECT rq.request_id, v.page // rq.n_z AS t, v.c, any_value(rq.n_z) AS n_z, count(*) AS k
    FROM rq JOIN f USING (path) JOIN v USING (path)
    WHERE v.page // rq.n_z < f.n_pages // rq.n_z GROUP BY ALL
  ) WHERE k = n_z GROUP BY request_id
)
SELECT rq.request_id, CAST(f.n_pages AS INTEGER) AS n_pages, CAST(f.n_pages // rq.n_z AS INTEGER) AS n_t,
       CAST(f.n_pages % rq.n_z AS INTEGER) AS leftover,
       CAST((f.n_pages // rq.n_z) * f.n_ch - coalesce(done.n_ok, 0) AS BIGINT) AS incomplete
FROM rq JOIN f USING (path) LEFT JOIN done USING (request_id)
