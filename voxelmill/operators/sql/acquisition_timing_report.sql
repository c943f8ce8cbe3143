-- Start, end, median page interval and backward jumps per file.
WITH p AS (
  SELECT path, page, min(acquired_at) AS acq FROM frame_pages WHERE acquired_at IS NOT NULL GROUP BY path, page
), g AS (
  SELECT *, epoch_us(acq) - lag(epoch_us(acq)) OVER (PARTITION BY path ORDER BY page) AS gap FROM p
)
SELECT path, arg_min(acq, page) AS first_at, arg_max(acq, page) AS last_at,
       CAST(count(*) FILTER (WHERE gap < 0) AS BIGINT) AS n_backward,
       CAST(quantile_disc(gap, 0.5) AS BIGINT) AS median_gap_us
FROM g GROUP BY path
