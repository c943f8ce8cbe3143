-- Latest outcome of every logged file.
SELECT request_id, output_dir, file_name, arg_max(status, (written_at, write_id)) AS status,
       arg_max(n_bytes, (written_at, write_id)) AS n_bytes, CAST(count(*) AS INTEGER) AS n_attempts,
       CAST(count(*) FILTER (WHERE status = 'failed') AS INTEGER) AS n_failed
FROM volume_writes GROUP BY ALL
