-- Latest request of each trimmed input path, with the number of submissions.
SELECT path AS input_path, arg_max(request_id, (submitted_at, request_id)) AS request_id,
       max(submitted_at) AS submitted_at, CAST(count(*) AS INTEGER) AS n_submissions
FROM (SELECT *, regexp_replace(input_path, '^\s+|\s+$', '', 'g') AS path FROM run_requests) GROUP BY path
