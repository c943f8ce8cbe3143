-- Level per (file, channel) from the first 400 pages and from the last 400 pages
-- (pages at or above one past the file's last page minus 400); full outer join of both.
WITH d AS (
  SELECT DISTINCT ON (path, page, c) * FROM frame_pages
  WHERE pixels IS NOT NULL AND len(pixels) = n_x * n_y
), ends AS (
  SELECT path, max(page) + 1 AS n_pages FROM frame_pages GROUP BY path
), head AS (
  SELECT path, c, i, avg(v) AS m
  FROM (SELECT *, unnest(pixels) AS v, unnest(range(len(pixels))) AS i FROM d WHERE page < 400) GROUP BY ALL
), tail AS (
  SELECT path, c, i, avg(v) AS m
  FROM (SELECT d.*, unnest(pixels) AS v, unnest(range(len(pixels))) AS i
        FROM d JOIN ends USING (path) WHERE page >= n_pages - 400) GROUP BY ALL
), hq AS (
  SELECT path, c, quantile_cont(m, 0.2) AS head_q FROM head GROUP BY path, c
), tq AS (
  SELECT path, c, quantile_cont(m, 0.2) AS tail_q FROM tail GROUP BY path, c
), both_ends AS (
  SELECT coalesce(hq.path, tq.path) AS path, coalesce(hq.c, tq.c) AS c, head_q, tail_q,
         CAST(floor(round_even(head_q, 0) / 100) * 100 AS INTEGER) AS head_level,
         CAST(floor(round_even(tail_q, 0) / 100) * 100 AS INTEGER) AS tail_level
  FROM hq FULL OUTER JOIN tq ON hq.path = tq.path AND hq.c = tq.c
)
SELECT path, c, head_q, tail_q, head_level, tail_level, tail_level - head_level AS level_change FROM both_ends
