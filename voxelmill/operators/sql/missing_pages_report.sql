-- (path, page, c) below each file's last page that has no row.
WITH f AS (SELECT path, max(page) AS last FROM frame_pages GROUP BY path),
ch AS (SELECT DISTINCT path, c FROM frame_pages),
grid AS (SELECT ch.path, ch.c, CAST(unnest(range(0, f.last + 1)) AS INTEGER) AS page FROM ch JOIN f USING (path))
SELECT g.path, g.page, g.c FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM frame_pages p WHERE p.path = g.path AND p.page = g.page AND p.c = g.c)
