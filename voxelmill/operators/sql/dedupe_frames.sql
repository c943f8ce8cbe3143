-- Rows, distinct rows and repeats per file (copies compared on every column).
SELECT a.path, a.n_rows, d.n_distinct, a.n_rows - d.n_distinct AS n_repeated
FROM (SELECT path, count(*) AS n_rows FROM frame_pages GROUP BY path) a
JOIN (SELECT path, count(*) AS n_distinct
      FROM (SELECT DISTINCT path, page, c, n_x, n_y, pixels, acquired_at FROM frame_pages) GROUP BY path) d
USING (path)
