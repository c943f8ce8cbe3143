-- Channels listed (one-based) by the latest request.
WITH lr AS (
  SELECT DISTINCT ON (path) * FROM (SELECT *, regexp_replace(input_path, '^\s+|\s+$', '', 'g') AS path FROM run_requests)
  ORDER BY path, submitted_at DESC, request_id DESC
),
k AS (SELECT DISTINCT path, page, c FROM frame_pages)
SELECT k.path, k.page, k.c FROM k JOIN lr USING (path)
WHERE lr.channels IS NULL OR list_contains(lr.channels, k.c + 1)
