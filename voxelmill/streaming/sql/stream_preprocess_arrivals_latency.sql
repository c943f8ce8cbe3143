-- Time from the last page arrival of each emitted volume to its emission.
WITH volumes AS (SELECT request_id, t, c, min(emitted_at) AS emitted_at FROM volume_emissions GROUP BY ALL),
arrived AS (SELECT path, page, min(arrived_at) AS arrived_at FROM page_arrivals GROUP BY ALL),
wanted AS (
  SELECT v.request_id, v.t, v.c, r.path, v.t * r.n_z + unnest(range(r.n_z)[r.zs + 1 : r.ze]) AS page
  FROM volumes v JOIN (
    SELECT request_id, n_z, regexp_replace(input_path, '^\s+|\s+$', '', 'g') AS path,
           CASE WHEN z_start IS NULL THEN 0 WHEN z_start < 0 THEN greatest(z_start + n_z, 0) ELSE least(z_start, n_z) END AS zs,
           CASE WHEN z_end IS NULL THEN n_z WHEN z_end < 0 THEN greatest(z_end + n_z, 0) ELSE least(z_end, n_z) END AS ze
    FROM run_requests WHERE n_z >= 1
  ) r USING (request_id)
  WHERE ze > zs
),
last AS (
  SELECT request_id, t, c, CASE WHEN count(arrived_at) = count(*) THEN max(arrived_at) END AS last_arrival
  FROM wanted LEFT JOIN arrived USING (path, page) GROUP BY ALL
)
SELECT request_id, t, c, last_arrival, emitted_at, epoch_us(emitted_at) - epoch_us(last_arrival) AS latency_us
FROM volumes LEFT JOIN last USING (request_id, t, c)
