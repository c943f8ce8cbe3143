-- Problems of each request.
WITH r AS (
  SELECT q.*, regexp_replace(input_path, '^\s+|\s+$', '', 'g') AS p,
         CASE WHEN z_start IS NULL THEN 0 WHEN z_start < 0 THEN greatest(z_start + greatest(n_z, 0), 0) ELSE least(z_start, greatest(n_z, 0)) END AS zs,
         CASE WHEN z_end IS NULL THEN greatest(n_z, 0) WHEN z_end < 0 THEN greatest(z_end + greatest(n_z, 0), 0) ELSE least(z_end, greatest(n_z, 0)) END AS ze
  FROM run_requests q
), probs AS (
  SELECT request_id, unnest([
    CASE WHEN NOT EXISTS (SELECT 1 FROM scope_files s WHERE s.path = r.p) THEN 'no_file' END,
    CASE WHEN binsize < 1 THEN 'bad_binsize' END,
    CASE WHEN bitdepth NOT BETWEEN 1 AND 16 THEN 'bad_bitdepth' END,
    CASE WHEN bg_percentile NOT BETWEEN 0 AND 100 THEN 'bad_percentile' END,
    CASE WHEN n_z < 1 THEN 'bad_n_z' END,
    CASE WHEN ze <= zs THEN 'empty_z' END,
    CASE WHEN (t_end IS NOT NULL AND t_end <= t_start) OR t_start < 0 THEN 'empty_time' END,
    CASE WHEN lower(trim(save_as)) NOT IN ('nrrd', 'tif', 'tiff') THEN 'bad_format' END,
    CASE WHEN coalesce(list_min(channels) < 1, false) THEN 'bad_channel' END
  ]) AS problem FROM r
)
SELECT request_id, problem FROM probs WHERE problem IS NOT NULL
