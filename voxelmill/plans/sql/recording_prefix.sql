-- Last dated recording id in each request's output folder.
SELECT request_id, coalesce(regexp_extract_all(output_dir, '202[0-9]-[0-9]{2}-[0-9]{2}-[0-9]{2}')[-1], '') AS prefix
FROM run_requests
